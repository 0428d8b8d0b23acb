WITH latest AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC) = 1
)
SELECT
    product_id, snapshot_date, stock_level, reorder_level, risk_status,
    (
        SELECT min(s.snapshot_date) FROM snapshots s
        WHERE s.product_id = l.product_id AND NOT EXISTS (
            FROM snapshots other
            WHERE other.product_id = l.product_id AND other.snapshot_date >= s.snapshot_date
                AND other.risk_status <> l.risk_status
        )
    ) AS status_since,
    max(snapshot_date) OVER () - snapshot_date AS age_days
FROM latest l

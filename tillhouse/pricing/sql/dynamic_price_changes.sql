WITH starts AS (
    SELECT *, lag(factor) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS old_factor
    FROM snapshots JOIN priced USING (product_id)
    QUALIFY old_factor IS DISTINCT FROM factor
)
SELECT
    product_id,
    snapshot_date AS change_date,
    base_price * old_factor AS old_price,
    base_price * factor AS new_price,
    snapshot_date - lag(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date)
        AS days_held
FROM starts
QUALIFY days_held IS NOT NULL

WITH on_hand AS (
    SELECT product_id, max(snapshot_date) AS snapshot_date, arg_max(stock_level, snapshot_date) AS stock
    FROM snapshots WHERE stock_level IS NOT NULL GROUP BY product_id
),
traced AS (
    SELECT
        s.product_id,
        delivery_id,
        snapshot_date,
        least(units, stock + units - sum(units) OVER (
            PARTITION BY s.product_id ORDER BY received_at DESC, delivery_id DESC
        ))::BIGINT AS units_on_hand,
        snapshot_date - received_at::DATE AS age_days,
        units_on_hand * if(unit_cost::VARCHAR LIKE '%nan', NULL, unit_cost) AS cost_value
    FROM on_hand s
    JOIN (SELECT DISTINCT * FROM deliveries WHERE units > 0) d
        ON d.product_id = s.product_id AND received_at < snapshot_date
    QUALIFY units_on_hand > 0
)
SELECT * FROM traced
UNION ALL BY NAME
SELECT product_id, s.snapshot_date, (stock - coalesce(sum(t.units_on_hand), 0))::BIGINT AS units_on_hand
FROM on_hand s LEFT JOIN traced t USING (product_id)
GROUP BY product_id, s.snapshot_date, stock
HAVING stock > coalesce(sum(t.units_on_hand), 0)

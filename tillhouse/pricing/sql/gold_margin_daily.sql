WITH costs AS (
    SELECT product_id, received_at, arg_max(unit_cost, delivery_id) AS unit_cost
    FROM deliveries
    WHERE received_at IS NOT NULL AND units > 0 AND unit_cost::VARCHAR NOT LIKE '%nan'
    GROUP BY ALL
),
costed AS (
    SELECT s.*, total_sale_amount AS amount, quantity * unit_cost AS paid
    FROM (SELECT * FROM loaded WHERE sales_date_only IS NOT NULL AND total_sale_amount IS NOT NULL) s
    ASOF LEFT JOIN costs c
        ON c.product_id = s.product_id AND c.received_at < s.sales_date_only::TIMESTAMP
)
SELECT
    sales_date_only,
    category,
    CASE
        WHEN stock_level IS NULL OR reorder_level IS NULL THEN 'no_stock_data'
        WHEN factor > 1 THEN 'scarce'
        WHEN factor < 1 THEN 'overstock'
        ELSE 'base'
    END AS price_tier,
    count(*) AS n_sales,
    sum(amount) AS revenue,
    count(*) FILTER (paid IS NULL) AS n_uncosted,
    coalesce(sum(amount) FILTER (paid IS NULL), 0) AS uncosted_revenue,
    coalesce(sum(paid), 0) AS cost,
    coalesce(sum(amount - paid), 0) AS margin,
    count(*) FILTER (quantity > 0 AND paid - amount > 0.000001) AS n_below_cost
FROM costed
GROUP BY ALL

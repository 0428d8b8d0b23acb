WITH running AS (
    SELECT s.product_id, sales_date_only, stock_level AS opening_stock, sale_time, quantity,
        sum(quantity) OVER (PARTITION BY s.product_id, sales_date_only ORDER BY sale_time) AS so_far
    FROM live s
    JOIN snapshots i ON i.product_id = s.product_id AND snapshot_date = sales_date_only
    WHERE sale_time IS NOT NULL AND quantity > 0 AND stock_level > 0
)
SELECT
    product_id, sales_date_only, opening_stock,
    min(sale_time) FILTER (so_far >= opening_stock) AS depleted_at,
    (arg_min(so_far, sale_time) FILTER (so_far >= opening_stock))::BIGINT AS units_at_depletion,
    sum(quantity)::BIGINT AS units_sold
FROM running
GROUP BY product_id, sales_date_only, opening_stock
HAVING units_sold >= opening_stock

SELECT
    sales_id, s.product_id, sales_date_only, snapshot_date, stock_level, reorder_level,
    base_price * coalesce(factor, 1) AS dynamic_unit_price,
    quantity * dynamic_unit_price * (1 - discount) AS total_sale_amount
FROM (SELECT * FROM sales JOIN priced USING (product_id) WHERE sales_date_only IS NOT NULL) s
ASOF LEFT JOIN (
    SELECT * FROM snapshots WHERE stock_level IS NOT NULL AND reorder_level IS NOT NULL
) i ON s.product_id = i.product_id AND sales_date_only >= snapshot_date

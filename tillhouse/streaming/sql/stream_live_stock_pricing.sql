WITH counts AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY product_id, inventory_date, updated_at ORDER BY update_id DESC
    ) = 1
)
SELECT
    sales_id, s.product_id, sale_time, update_id,
    if(update_id IS NULL, s.stock_level, u.stock_level) AS stock_level,
    if(update_id IS NULL, s.reorder_level, u.reorder_level) AS reorder_level,
    base_price * coalesce(u.factor, s.factor) AS dynamic_unit_price,
    quantity * (base_price * coalesce(u.factor, s.factor)) * (1 - discount) AS total_sale_amount
FROM (SELECT * FROM loaded WHERE source = 'live' AND sale_time IS NOT NULL) s
ASOF LEFT JOIN counts u
    ON s.product_id = u.product_id AND sales_date_only = snapshot_date AND sale_time >= updated_at

SELECT
    s.sales_id, s.product_id, s.sales_date_only, s.quantity, u.stock_level, u.reorder_level,
    s.dynamic_unit_price AS old_unit_price,
    s.base_price * u.factor AS new_unit_price,
    s.total_sale_amount AS old_amount,
    s.quantity * new_unit_price * (1 - s.discount) AS new_amount
FROM loaded s
JOIN last_updates u ON u.product_id = s.product_id AND u.snapshot_date = s.sales_date_only
WHERE u.factor <> s.factor

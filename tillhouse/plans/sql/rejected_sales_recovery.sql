SELECT
    s.product_id, sales_id, sales_date, customer_id, quantity, discount, sales_date_only,
    product_name, category, base_price, supplier_id, inventory_date, stock_level, reorder_level,
    base_price * coalesce(factor, 1) AS dynamic_unit_price,
    quantity * dynamic_unit_price * (1 - discount) AS total_sale_amount,
    source
FROM sales s
JOIN last_changes p ON p.product_id = s.product_id
LEFT JOIN snapshots i ON i.product_id = s.product_id AND snapshot_date = sales_date_only
WHERE sales_date_only IS NOT NULL AND NOT is_deleted AND base_price::VARCHAR NOT LIKE '%nan'
    AND s.product_id NOT IN (SELECT product_id FROM priced)

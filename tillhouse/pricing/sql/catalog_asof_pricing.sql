WITH states AS (
    SELECT product_id, changed_at, changed_at AS since, base_price, is_deleted
    FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT product_id, NULL, TIMESTAMP '0001-01-01', base_price, false FROM raw_products
)
SELECT
    sales_id, s.product_id, sale_time, changed_at, base_price,
    base_price * coalesce(factor, 1) AS dynamic_unit_price,
    quantity * dynamic_unit_price * (1 - discount) AS total_sale_amount
FROM live s
ASOF JOIN states p ON s.product_id = p.product_id AND sale_time >= since
LEFT JOIN snapshots i ON i.product_id = s.product_id AND snapshot_date = sales_date_only
WHERE NOT is_deleted AND base_price::VARCHAR NOT LIKE '%nan'

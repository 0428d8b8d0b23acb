SELECT 'missing_base_price' AS rule, count(*) AS n_rows
FROM raw_products
WHERE base_price IS NULL OR base_price::VARCHAR LIKE '%nan'
UNION ALL SELECT 'negative_stock', count(*) FROM raw_inventory WHERE stock_level < 0
UNION ALL SELECT 'sentinel_date', count(*) FROM raw_sales WHERE sales_date = 'Invalid_Date_String'
UNION ALL SELECT 'null_date', count(*) FROM raw_sales WHERE sales_date IS NULL
UNION ALL
SELECT 'malformed_date', count(*)
FROM history
WHERE sales_date <> 'Invalid_Date_String' AND sales_date_only IS NULL

SELECT
    sales_id, sales_date, s.product_id, customer_id, quantity, discount, file_name,
    CASE
        WHEN sales_date IS NULL THEN 'null_date'
        WHEN sales_date = 'Invalid_Date_String' THEN 'sentinel_date'
        WHEN sales_date_only IS NULL AND source = 'live' THEN 'malformed_date'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN base_price IS NULL OR base_price::VARCHAR LIKE '%nan' THEN 'missing_base_price'
    END AS reason
FROM sales s
LEFT JOIN raw_products p ON p.product_id = s.product_id
WHERE reason IS NOT NULL

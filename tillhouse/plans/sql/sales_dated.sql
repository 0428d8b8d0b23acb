SELECT sales_id, sales_date, product_id, customer_id, quantity, discount, sales_channel, file_name,
    sales_date_only
FROM live
WHERE sales_date_only IS NOT NULL

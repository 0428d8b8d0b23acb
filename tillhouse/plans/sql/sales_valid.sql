SELECT sales_id, sales_date, product_id, customer_id, quantity, discount, sales_date_only
FROM history
WHERE sales_date <> 'Invalid_Date_String'

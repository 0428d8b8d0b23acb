SELECT s.product_id, sales_date_only, sales_id, sales_date, customer_id, quantity, discount,
    inventory_date, stock_level, reorder_level
FROM history s
LEFT JOIN stock i ON i.product_id = s.product_id AND i.inventory_date = s.sales_date_only::VARCHAR
WHERE sales_date <> 'Invalid_Date_String'

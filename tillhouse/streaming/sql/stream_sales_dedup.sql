SELECT DISTINCT sales_id, sales_date, product_id, customer_id, quantity, discount FROM live_sales

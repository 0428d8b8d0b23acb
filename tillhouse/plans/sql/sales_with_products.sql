SELECT product_id, sales_id, sales_date, customer_id, quantity, discount, sales_date_only,
    product_name, category, base_price, supplier_id
FROM silver

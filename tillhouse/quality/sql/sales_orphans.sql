SELECT sales_id, sales_date, product_id, customer_id, quantity, discount, source, missing
FROM (
    SELECT *, 'product' AS missing FROM sales ANTI JOIN raw_products USING (product_id)
    UNION ALL BY NAME
    SELECT *, 'customer' AS missing FROM sales ANTI JOIN raw_customers USING (customer_id)
)

SELECT
    product_id, sales_date_only, stock_level,
    sum(quantity)::BIGINT AS units_sold,
    units_sold - stock_level AS units_short,
    count(*) AS n_sales,
    count(DISTINCT customer_id) AS n_customers
FROM loaded
GROUP BY product_id, sales_date_only, stock_level
HAVING units_sold > stock_level

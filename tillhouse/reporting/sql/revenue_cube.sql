SELECT
    grouping(category, segment, country)::INTEGER AS total_level,
    category, segment, country,
    count(*) AS n_sales,
    count(DISTINCT customer_id) AS n_customers,
    sum(quantity)::BIGINT AS units,
    sum(total_sale_amount) AS revenue,
    avg(dynamic_unit_price) AS average_selling_price
FROM silver LEFT JOIN raw_customers USING (customer_id) LEFT JOIN raw_suppliers USING (supplier_id)
GROUP BY CUBE (category, segment, country)
HAVING n_sales > 0

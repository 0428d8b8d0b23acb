SELECT
    sales_date_only,
    category,
    count(*) AS n_sales,
    sum(quantity * base_price) AS list_revenue,
    0.2 * coalesce(sum(quantity * base_price) FILTER (factor > 1), 0) AS surcharge,
    0.1 * coalesce(sum(quantity * base_price) FILTER (factor < 1), 0) AS markdown,
    sum(quantity * dynamic_unit_price * discount) AS discount_given,
    sum(total_sale_amount) AS revenue
FROM silver
WHERE total_sale_amount IS NOT NULL
GROUP BY ALL

SELECT
    sales_date_only,
    sum(total_sale_amount) AS daily_revenue,
    sum(quantity)::BIGINT AS units_sold,
    avg(dynamic_unit_price) AS average_selling_price
FROM silver
GROUP BY ALL
ORDER BY sales_date_only DESC NULLS LAST

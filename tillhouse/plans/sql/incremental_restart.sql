SELECT
    sales_date_only,
    count(*) AS silver_rows,
    sum(total_sale_amount) AS silver_revenue,
    sum(total_sale_amount) AS daily_revenue,
    sum(quantity)::BIGINT AS units_sold,
    avg(dynamic_unit_price) AS average_selling_price
FROM loaded
GROUP BY ALL

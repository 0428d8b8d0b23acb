SELECT
    sales_date_only,
    CASE WHEN bool_or(source = 'history') THEN 'updated' ELSE 'inserted' END AS action,
    count(*) FILTER (source = 'live') AS rows_added,
    sum(total_sale_amount) FILTER (source = 'history') AS revenue_before,
    (sum(quantity) FILTER (source = 'history'))::BIGINT AS units_before,
    sum(total_sale_amount) AS daily_revenue,
    sum(quantity)::BIGINT AS units_sold,
    avg(dynamic_unit_price) AS average_selling_price
FROM loaded
GROUP BY sales_date_only
HAVING rows_added > 0

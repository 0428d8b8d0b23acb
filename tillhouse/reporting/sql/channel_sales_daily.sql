SELECT
    sales_date_only,
    sales_channel,
    count(*) AS n_sales,
    sum(quantity)::BIGINT AS units,
    sum(total_sale_amount) AS revenue,
    sum(quantity * dynamic_unit_price * discount) AS discount_given
FROM loaded
WHERE source = 'live'
GROUP BY ALL

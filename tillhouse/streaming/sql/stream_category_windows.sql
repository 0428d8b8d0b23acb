SELECT
    time_bucket(INTERVAL 5 MINUTES, sale_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 15 MINUTES AS window_end,
    category,
    count(*) AS n_sales,
    count(*) FILTER (factor > 1) AS n_scarce,
    sum(quantity)::BIGINT AS units,
    sum(total_sale_amount) AS revenue
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM loaded)
WHERE source = 'live' AND sale_time IS NOT NULL
GROUP BY ALL

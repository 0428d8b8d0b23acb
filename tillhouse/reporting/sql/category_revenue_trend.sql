SELECT
    *,
    avg(revenue) OVER (by_day ROWS 6 PRECEDING) AS average_7d,
    revenue / nullif(lag(revenue, 7) OVER by_day, 0) AS ratio_to_week_before,
    sum(revenue) OVER by_day AS cumulative_revenue
FROM category_days
WINDOW by_day AS (PARTITION BY category ORDER BY sales_date_only)

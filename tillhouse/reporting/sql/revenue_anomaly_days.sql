SELECT
    *,
    median(revenue) OVER recent AS baseline,
    mad(revenue) OVER recent AS spread,
    CASE
        WHEN revenue - baseline > 5 * spread + 0.01 THEN 'high'
        WHEN baseline - revenue > 5 * spread + 0.01 THEN 'low'
        ELSE 'normal'
    END AS flag
FROM category_days
WINDOW recent AS (
    PARTITION BY category ORDER BY sales_date_only ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 14

WITH classes AS (
    SELECT
        source,
        sales_date_only,
        unnest(['quantity', 'discount', 'category']) AS feature,
        unnest([quantity::VARCHAR, (discount + 0)::VARCHAR, category]) AS class
    FROM sales LEFT JOIN raw_products USING (product_id)
    WHERE sales_date_only IS NOT NULL
),
past AS (
    SELECT feature, class, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM classes
    WHERE source = 'history'
    GROUP BY feature, class
),
present AS (
    SELECT sales_date_only, feature, class, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY sales_date_only, feature) AS share
    FROM classes
    WHERE source = 'live'
    GROUP BY sales_date_only, feature, class
)
SELECT
    sales_date_only,
    present.feature,
    sum(n)::BIGINT AS n_rows,
    CASE WHEN EXISTS (FROM past) THEN sum(least(present.share, coalesce(past.share, 0))) END
        AS overlap,
    count(*) FILTER (past.share IS NULL) AS n_new_values
FROM present
LEFT JOIN past ON past.feature = present.feature AND past.class IS NOT DISTINCT FROM present.class
GROUP BY sales_date_only, present.feature

WITH purchases AS (
    SELECT *, min(week_start) OVER (PARTITION BY customer_id) AS cohort_week
    FROM dated_silver
    WHERE customer_id IS NOT NULL
),
weeks AS (
    SELECT
        cohort_week,
        unnest(generate_series(0, ((SELECT max(week_start) FROM purchases) - cohort_week) // 7))
            AS weeks_since,
        count(DISTINCT customer_id) AS cohort_size
    FROM purchases
    GROUP BY cohort_week
)
SELECT
    w.cohort_week, weeks_since, cohort_size,
    count(DISTINCT customer_id) AS n_active,
    n_active / cohort_size AS retention,
    coalesce(sum(total_sale_amount), 0) AS revenue
FROM weeks w
LEFT JOIN purchases p
    ON p.cohort_week = w.cohort_week AND p.week_start - p.cohort_week = 7 * weeks_since
GROUP BY w.cohort_week, weeks_since, cohort_size

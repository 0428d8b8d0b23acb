WITH arrivals AS (SELECT file_name, min(arrived_at) AS arrived_at FROM file_arrivals GROUP BY ALL)
SELECT
    file_name,
    arrived_at,
    epoch(arrived_at - lag(arrived_at) OVER (ORDER BY arrived_at NULLS LAST, file_name))
        AS pause_seconds,
    count(*) AS n_rows,
    count(*) FILTER (sales_date_only IS NULL) AS n_undated,
    count(*) - count(DISTINCT (sales_id, sales_date, product_id, customer_id, quantity, discount))
        AS n_repeats,
    CASE WHEN arrived_at IS NOT NULL
        THEN count(*) FILTER (sale_time < arrived_at - INTERVAL 60 SECONDS)
    END AS n_late,
    epoch(arrived_at - min(sale_time)) AS max_lag_seconds
FROM live LEFT JOIN arrivals USING (file_name)
GROUP BY file_name, arrived_at

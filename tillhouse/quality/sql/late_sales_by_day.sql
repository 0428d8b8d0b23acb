SELECT
    *,
    sum(n_sales) OVER (PARTITION BY sales_date_only ORDER BY days_late)
        / sum(n_sales) OVER (PARTITION BY sales_date_only) AS share_booked
FROM (
    SELECT
        sales_date_only,
        arrived_at::DATE - sales_date_only AS days_late,
        count(DISTINCT file_name) AS n_files,
        count(*) AS n_sales
    FROM live
    JOIN (SELECT file_name, min(arrived_at) AS arrived_at FROM file_arrivals GROUP BY ALL)
        USING (file_name)
    WHERE sales_date_only IS NOT NULL
    GROUP BY ALL
)

SELECT
    file_name,
    coalesce(notices, 0) AS n_notices,
    first_arrived_at,
    CASE
        WHEN notices IS NULL THEN 'not_announced'
        WHEN landed IS NULL THEN 'no_rows'
        ELSE 'loaded'
    END AS status,
    coalesce(landed, 0) AS rows_in_file,
    CASE WHEN notices IS NULL THEN 0 ELSE coalesce(accepted, 0) END AS rows_appended
FROM (
    SELECT file_name, count(DISTINCT event_id) AS notices, min(arrived_at) AS first_arrived_at
    FROM file_arrivals
    GROUP BY ALL
)
FULL JOIN (SELECT file_name, count(*) AS landed FROM live_sales GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS accepted FROM loaded GROUP BY ALL) USING (file_name)

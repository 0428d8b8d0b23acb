WITH minutes AS (
    SELECT
        source,
        (isodow(sale_time) - 1)::INTEGER AS weekday,
        hour(sale_time)::INTEGER AS hour,
        date_trunc('minute', sale_time) AS minute,
        count(DISTINCT (customer_id, sale_time)) AS n_checkouts,
        count(*) AS n_lines
    FROM sales
    WHERE customer_id IS NOT NULL AND sale_time IS NOT NULL
    GROUP BY ALL
),
hours AS (
    SELECT source, (slot // 24)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour
    FROM (SELECT source, unnest(range(168)) AS slot FROM (SELECT DISTINCT source FROM minutes))
)
SELECT
    source,
    weekday,
    hour,
    coalesce(sum(n_checkouts), 0)::BIGINT AS n_checkouts,
    coalesce(sum(n_lines), 0)::BIGINT AS n_lines,
    coalesce(max(n_checkouts), 0) AS peak_per_minute
FROM hours LEFT JOIN minutes USING (source, weekday, hour)
GROUP BY ALL

WITH gaps AS (
    SELECT
        product_id,
        snapshot_date + 1 AS gap_start,
        lead(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) - 1 AS gap_end,
        stock_level AS stock_before
    FROM snapshots
    QUALIFY gap_end >= gap_start
)
SELECT g.product_id, gap_start, gap_end, gap_end - gap_start + 1 AS n_days, stock_before,
    count(sales_id) AS n_sales
FROM gaps g
LEFT JOIN history s ON s.product_id = g.product_id AND sales_date_only BETWEEN gap_start AND gap_end
GROUP BY ALL

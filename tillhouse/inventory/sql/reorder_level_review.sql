WITH complete AS (SELECT * FROM snapshots WHERE stock_level + reorder_level IS NOT NULL),
waits AS (
    SELECT low.product_id, filled.snapshot_date - min(low.snapshot_date) AS waited
    FROM (SELECT * FROM complete WHERE stock_level < reorder_level) low
    ASOF JOIN (SELECT * FROM complete WHERE stock_level >= reorder_level) filled
        ON low.product_id = filled.product_id AND low.snapshot_date < filled.snapshot_date
    GROUP BY low.product_id, filled.snapshot_date
),
draws AS (
    SELECT a.product_id, a.stock_level - b.stock_level AS drawn
    FROM complete a
    JOIN complete b ON b.product_id = a.product_id AND b.snapshot_date = a.snapshot_date + 1
    WHERE b.stock_level BETWEEN 1 AND a.stock_level
)
SELECT
    *,
    -- The 95th percentile of the standard normal distribution.
    1.6448536269514722 * draw_deviation * sqrt(lead_days) AS safety_stock,
    daily_draw * lead_days + safety_stock AS needed_level
FROM (SELECT DISTINCT product_id FROM snapshots)
LEFT JOIN (
    SELECT product_id, arg_max(reorder_level, snapshot_date) AS reorder_level
    FROM complete GROUP BY ALL
) USING (product_id)
LEFT JOIN (SELECT product_id, avg(waited) AS lead_days FROM waits GROUP BY ALL) USING (product_id)
LEFT JOIN (
    SELECT product_id, avg(drawn) AS daily_draw, stddev_samp(drawn) AS draw_deviation
    FROM draws GROUP BY ALL
) USING (product_id)

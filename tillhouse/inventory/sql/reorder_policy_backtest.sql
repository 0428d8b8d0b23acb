WITH RECURSIVE starts AS (
    SELECT product_id, base_price, reorder_level, snapshot_date, stock_level, last_day
    FROM snapshots JOIN priced USING (product_id) JOIN period ON snapshot_date <= last_day
    WHERE stock_level IS NOT NULL AND reorder_level > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date) = 1
),
evenings AS (
    SELECT product_id, snapshot_date - 1 AS day, stock_level AS closing, NULL::DATE AS due,
        0::BIGINT AS ordered, 0::BIGINT AS sold, 0::BIGINT AS lost, false AS orders,
        0::DOUBLE AS earned
    FROM starts
    UNION ALL
    SELECT product_id, today, remaining, if(reorders, today + 3, due),
        if(reorders, 2 * reorder_level - remaining, ordered), served, wanted - served, reorders,
        served * base_price * CASE
            WHEN opening < reorder_level THEN 1.2 WHEN opening > 2 * reorder_level THEN 0.9 ELSE 1
        END
    FROM (
        SELECT
            e.product_id, due, ordered, base_price, reorder_level,
            day + 1 AS today,
            closing + if(due = today, ordered, 0) AS opening,
            coalesce(d.units, 0) AS wanted,
            least(opening, wanted) AS served,
            opening - served AS remaining,
            remaining < reorder_level AND (due IS NULL OR due <= today) AS reorders
        FROM evenings e
        JOIN starts s ON s.product_id = e.product_id AND day < last_day
        LEFT JOIN demand d ON d.product_id = e.product_id AND d.snapshot_date = day + 1
    )
)
SELECT
    product_id,
    sum(sold)::BIGINT AS units_sold,
    sum(lost)::BIGINT AS units_lost,
    count(*) FILTER (orders) AS n_orders,
    arg_max(closing, day) AS final_stock,
    sum(earned) AS revenue
FROM evenings
GROUP BY ALL

WITH observed AS (
    SELECT product_id, category, factor, ln(factor) AS x, ln(1 + coalesce(units, 0)) AS y
    FROM snapshots
    JOIN priced USING (product_id)
    LEFT JOIN demand USING (product_id, snapshot_date)
    JOIN period ON snapshot_date BETWEEN first_day AND last_day
    WHERE stock_level > 0 AND reorder_level IS NOT NULL
),
centred AS (
    SELECT product_id, category, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy,
        min(factor) OVER own < max(factor) OVER own AS varies
    FROM observed
    WINDOW own AS (PARTITION BY product_id)
)
SELECT
    category,
    count(*) AS n_observations,
    count(DISTINCT product_id) FILTER (varies) AS n_varying_products,
    CASE WHEN n_varying_products > 0 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY category

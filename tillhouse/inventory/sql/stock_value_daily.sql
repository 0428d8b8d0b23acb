WITH counts AS (
    SELECT * FROM snapshots JOIN priced USING (product_id) WHERE stock_level IS NOT NULL
),
days AS (
    SELECT product_id, unnest(generate_series(
        min(snapshot_date), (SELECT max(snapshot_date) FROM counts), INTERVAL 1 DAY
    ))::DATE AS stock_date
    FROM counts
    GROUP BY product_id
)
SELECT
    stock_date,
    category,
    count(*) AS n_products,
    count(*) FILTER (snapshot_date < stock_date) AS n_carried,
    sum(stock_level)::BIGINT AS stock_units,
    sum(stock_level * base_price) AS stock_value
FROM days ASOF JOIN counts ON days.product_id = counts.product_id AND stock_date >= snapshot_date
GROUP BY stock_date, category

WITH weeks AS (
    SELECT product_id, category, week_start, sum(quantity) AS q,
        sum(quantity * dynamic_unit_price) / sum(quantity) AS p
    FROM dated_silver
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT
    w1.category,
    w1.week_start,
    count(*) AS n_products,
    sum(w1.p * w0.q) / nullif(sum(w0.p * w0.q), 0) AS price_index,
    sum(w1.p * w1.q) / nullif(sum(w1.p * w0.q), 0) AS volume_index
FROM weeks w1
JOIN weeks w0 ON w0.product_id = w1.product_id AND w0.week_start + 7 = w1.week_start
GROUP BY ALL

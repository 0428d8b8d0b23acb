WITH ranked AS (
    SELECT
        week_start,
        category,
        row_number() OVER (
            PARTITION BY week_start, category
            ORDER BY round(sum(total_sale_amount), 5) DESC, product_id
        ) AS position,
        product_id,
        product_name,
        sum(total_sale_amount) AS revenue,
        sum(quantity)::BIGINT AS units
    FROM dated_silver
    WHERE total_sale_amount IS NOT NULL
    GROUP BY week_start, category, product_id, product_name
)
SELECT w1.*, w0.position AS previous_position
FROM ranked w1
LEFT JOIN ranked w0 ON w0.product_id = w1.product_id AND w0.week_start + 7 = w1.week_start
WHERE w1.position <= 10

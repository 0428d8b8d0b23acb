WITH earners AS (
    SELECT product_id, sum(total_sale_amount) AS revenue, revenue::DECIMAL(30, 5) AS exact
    FROM silver
    GROUP BY product_id
    HAVING exact > 0
)
SELECT
    product_id,
    revenue,
    row_number() OVER best_first AS position,
    sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_share,
    CASE
        WHEN sum(exact) OVER best_first - exact < 0.80 * sum(exact) OVER () THEN 'A'
        WHEN sum(exact) OVER best_first - exact < 0.95 * sum(exact) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM earners
WINDOW best_first AS (ORDER BY exact DESC, product_id)

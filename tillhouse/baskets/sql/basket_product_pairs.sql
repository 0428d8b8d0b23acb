WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_items)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS n_both,
    a.n AS n_a,
    b.n AS n_b,
    count(*) * (SELECT count(DISTINCT (customer_id, sale_time)) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b USING (customer_id, sale_time)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING n_both >= 3

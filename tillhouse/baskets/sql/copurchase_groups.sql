WITH RECURSIVE items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_items),
links AS (
    SELECT a.product_id AS one, b.product_id AS other
    FROM items a JOIN items b USING (customer_id, sale_time)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n
    HAVING count(*) >= 3 AND 40 * count(*) >= a.n + b.n - count(*)
),
reached AS (
    SELECT DISTINCT product_id AS origin, product_id FROM items
    UNION
    SELECT origin, other FROM reached JOIN links ON one = product_id WHERE origin < other
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id

WITH RECURSIVE found AS (
    SELECT customer_id, sale_time, [product_id] AS members FROM basket_items
    UNION ALL
    SELECT customer_id, sale_time, list_append(members, product_id)
    FROM found JOIN basket_items USING (customer_id, sale_time)
    WHERE product_id > members[-1] AND len(members) < 5
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 5
)
SELECT array_to_string(members, ',') AS bundle, len(members)::INTEGER AS n_products,
    count(*) AS n_baskets
FROM found
WHERE len(members) BETWEEN 3 AND 5
GROUP BY members

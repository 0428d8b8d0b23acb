WITH sold AS (SELECT * FROM demand WHERE product_id IS NOT NULL)
SELECT
    product_id,
    category,
    count(*) AS selling_days,
    (max(last_day) - min(snapshot_date) + 1) / selling_days AS interval_days,
    (selling_days * sum(units * units) - sum(units) ** 2) / sum(units) ** 2 AS variation,
    CASE WHEN interval_days < 1.32
        THEN if(variation < 0.49, 'smooth', 'erratic')
        ELSE if(variation < 0.49, 'intermittent', 'lumpy')
    END AS pattern
FROM (SELECT *, max(snapshot_date) OVER () AS last_day FROM sold)
JOIN raw_products USING (product_id)
GROUP BY product_id, category

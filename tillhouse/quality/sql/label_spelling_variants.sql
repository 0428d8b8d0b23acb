SELECT
    column_name,
    label,
    first_value(label) OVER (
        PARTITION BY column_name, lower(trim(label, ' ')) ORDER BY count(*) DESC, label
    ) AS usual_label,
    count(*) AS n_rows
FROM (
    SELECT 'category' AS column_name, category AS label FROM raw_products
    UNION ALL SELECT 'segment', segment FROM raw_customers
    UNION ALL SELECT 'country', country FROM raw_suppliers
)
GROUP BY column_name, label
QUALIFY label <> usual_label

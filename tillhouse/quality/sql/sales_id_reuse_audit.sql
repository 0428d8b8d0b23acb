SELECT
    sales_id,
    count(*) AS n_rows,
    count(DISTINCT (sales_date, product_id, customer_id, quantity, discount)) AS n_versions,
    count(DISTINCT (source, file_name)) AS n_files,
    CASE WHEN n_versions = 1 THEN 'resent' WHEN n_versions = n_rows THEN 'reused' ELSE 'both' END
        AS kind
FROM sales
GROUP BY sales_id
HAVING n_rows > 1

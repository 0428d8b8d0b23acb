WITH all_rows AS (
    SELECT 'raw_sales' AS table_name, * FROM raw_sales
    UNION ALL BY NAME SELECT 'raw_products' AS table_name, * FROM raw_products
    UNION ALL BY NAME SELECT 'raw_customers' AS table_name, * FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_suppliers' AS table_name, * FROM raw_suppliers
    UNION ALL BY NAME SELECT 'raw_inventory' AS table_name, * FROM raw_inventory
),
cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM all_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
typed AS (
    SELECT
        c.table_name,
        c.column_name,
        cells.table_name AS in_table,
        CASE WHEN data_type = 'VARCHAR' THEN cell END AS text,
        CASE WHEN data_type = 'BIGINT' THEN cell::BIGINT END AS whole,
        CASE WHEN data_type <> 'VARCHAR' THEN nullif(cell::DOUBLE, 'NaN') END AS number
    FROM information_schema.columns c
    LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
    WHERE c.table_name IN
        ('raw_sales', 'raw_products', 'raw_customers', 'raw_suppliers', 'raw_inventory')
)
SELECT
    table_name,
    column_name,
    count(in_table) AS n_rows,
    count(in_table) - count(text) - count(number) AS n_missing,
    count(DISTINCT text) + greatest(count(DISTINCT whole), count(DISTINCT number)) AS n_distinct,
    min(number) AS min_number,
    max(number) AS max_number,
    max(length(text)) AS max_length
FROM typed
GROUP BY ALL

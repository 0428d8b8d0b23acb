SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_null
FROM (
    UNPIVOT (
        SELECT 'bronze_sales' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM raw_sales
        UNION ALL BY NAME
        SELECT 'bronze_products' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
        FROM raw_products
        UNION ALL BY NAME
        SELECT 'bronze_customers' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
        FROM raw_customers
        UNION ALL BY NAME
        SELECT 'bronze_suppliers' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
        FROM raw_suppliers
        UNION ALL BY NAME
        SELECT 'bronze_inventory' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
        FROM raw_inventory
    ) ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)

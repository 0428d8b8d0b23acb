SELECT table_name, n_rows, units::BIGINT AS units, revenue::DOUBLE AS revenue
FROM (
    SELECT 'bronze_sales', count(*), sum(quantity), NULL FROM raw_sales
    UNION ALL SELECT 'bronze_products', count(*), NULL, NULL FROM raw_products
    UNION ALL SELECT 'bronze_customers', count(*), NULL, NULL FROM raw_customers
    UNION ALL SELECT 'bronze_suppliers', count(*), NULL, NULL FROM raw_suppliers
    UNION ALL SELECT 'bronze_inventory', count(*), sum(stock_level), NULL FROM raw_inventory
    UNION ALL
    SELECT 'silver_sales_enriched', count(*), sum(quantity), sum(total_sale_amount) FROM silver
    UNION ALL SELECT 'silver_products', count(*), NULL, NULL FROM priced
    UNION ALL SELECT 'silver_inventory', count(*), sum(stock_level), NULL FROM stock
    UNION ALL
    SELECT 'gold_sales_daily', count(DISTINCT [sales_date_only]), sum(quantity),
        sum(total_sale_amount)
    FROM silver
    UNION ALL SELECT 'gold_inventory_risk', count(*), sum(stock_level), NULL FROM stock
) AS totals (table_name, n_rows, units, revenue)

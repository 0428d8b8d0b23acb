WITH stages(stage) AS (VALUES ('history'), ('sales'), ('stock')),
records AS (
    SELECT stage, stock_level, risk_status
    FROM stages JOIN all_counts ON update_id IS NULL OR stage = 'stock'
    QUALIFY row_number() OVER (
        PARTITION BY stage, inventory_date, product_id
        ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT
    stage,
    'gold_sales_daily' AS table_name,
    count(DISTINCT [sales_date_only]) FILTER (source IS NOT NULL) AS n_rows,
    n_rows AS n_keys,
    sum(quantity)::BIGINT AS units,
    sum(total_sale_amount) AS revenue
FROM stages LEFT JOIN loaded ON source = 'history' OR stage <> 'history'
GROUP BY stage
UNION ALL BY NAME
SELECT
    stage,
    'gold_inventory_risk' AS table_name,
    count(risk_status) AS n_rows,
    n_rows AS n_keys,
    sum(stock_level)::BIGINT AS units,
    count(*) FILTER (risk_status <> 'HEALTHY') AS n_at_risk
FROM stages LEFT JOIN records USING (stage)
GROUP BY stage

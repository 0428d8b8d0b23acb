WITH checked AS (
    SELECT
        sales_date_only,
        sales_date IS NULL OR sales_date = 'Invalid_Date_String'
            OR (source = 'live' AND sales_date_only IS NULL) AS bad_date,
        base_price IS NULL AS bad_product
    FROM sales LEFT JOIN priced USING (product_id)
),
received AS (
    SELECT
        sales_date_only,
        count(*) AS raw_rows,
        count(*) FILTER (bad_date) AS dropped_date,
        count(*) FILTER (bad_product AND NOT bad_date) AS dropped_product
    FROM checked
    GROUP BY ALL
),
kept AS (
    SELECT
        sales_date_only,
        count(*) AS n_rows,
        count(*) FILTER (inventory_date IS NULL) AS n_unmatched,
        sum(total_sale_amount) AS revenue
    FROM loaded
    GROUP BY ALL
)
SELECT
    r.*,
    coalesce(n_rows, 0) AS silver_rows,
    coalesce(n_unmatched, 0) AS rows_without_stock,
    revenue AS silver_revenue,
    revenue AS gold_revenue
FROM received r
LEFT JOIN kept k ON k.sales_date_only IS NOT DISTINCT FROM r.sales_date_only

-- The terms that all other statements use.
-- NaN is told by its text: DuckDB answers isnan() from Parquet statistics, which leave NaN out.
WITH sales AS (
    SELECT
        *,
        TRY_CAST(CASE
            WHEN regexp_full_match(trim(sales_date, ' '), '\d{4}')
                THEN trim(sales_date, ' ') || '-1-1'
            WHEN regexp_full_match(trim(sales_date, ' '), '\d{4}-\d\d?')
                THEN trim(sales_date, ' ') || '-1'
            ELSE regexp_extract(trim(sales_date, ' '), '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1)
        END AS DATE) AS sales_date_only,
        CASE WHEN regexp_full_match(sales_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(sales_date AS TIMESTAMP)
        END AS sale_time
    FROM (
        SELECT *, 'history' AS source FROM raw_sales
        UNION ALL BY NAME
        SELECT *, 'live' AS source FROM live_sales
    )
),
history AS (SELECT * FROM sales WHERE source = 'history'),
live AS (SELECT * FROM sales WHERE source = 'live'),
period AS (SELECT min(sales_date_only) AS first_day, max(sales_date_only) AS last_day FROM history),
demand AS (
    SELECT product_id, sales_date_only AS snapshot_date, sum(quantity)::BIGINT AS units
    FROM history
    WHERE quantity > 0 AND sales_date_only IS NOT NULL
    GROUP BY ALL
),
basket_items AS (
    SELECT DISTINCT customer_id, sale_time, product_id
    FROM history
    WHERE customer_id IS NOT NULL AND sale_time IS NOT NULL AND product_id IS NOT NULL
),
priced AS (SELECT * FROM raw_products WHERE base_price::VARCHAR NOT LIKE '%nan'),
last_changes AS (
    SELECT * FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
),
all_counts AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(inventory_date, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(inventory_date AS DATE)
        END AS snapshot_date,
        CASE
            WHEN stock_level < reorder_level THEN 1.2
            WHEN stock_level > 2 * reorder_level THEN 0.9
            ELSE 1
        END::DOUBLE AS factor,
        CASE
            WHEN stock_level = 0 THEN 'OUT OF STOCK'
            WHEN stock_level < reorder_level THEN 'HIGH RISK'
            ELSE 'HEALTHY'
        END AS risk_status
    FROM (
        SELECT * REPLACE (CASE WHEN stock_level < 0 THEN 0 ELSE stock_level END AS stock_level)
        FROM (
            SELECT * FROM raw_inventory
            UNION ALL BY NAME
            SELECT DISTINCT * FROM inventory_updates
        )
    )
),
stock AS (SELECT * EXCLUDE (update_id, updated_at) FROM all_counts WHERE update_id IS NULL),
snapshots AS (SELECT * FROM stock WHERE snapshot_date IS NOT NULL),
updates AS (SELECT * FROM all_counts WHERE update_id IS NOT NULL),
last_updates AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY inventory_date, product_id ORDER BY updated_at DESC, update_id DESC
    ) = 1
),
loaded AS (
    SELECT
        s.*,
        p.* EXCLUDE (product_id),
        i.inventory_date,
        i.stock_level,
        i.reorder_level,
        coalesce(i.factor, 1) AS factor,
        p.base_price * coalesce(i.factor, 1) AS dynamic_unit_price,
        s.quantity * dynamic_unit_price * (1 - s.discount) AS total_sale_amount
    FROM sales s
    JOIN priced p ON p.product_id = s.product_id
    LEFT JOIN stock i
        ON i.product_id = s.product_id AND i.inventory_date = s.sales_date_only::VARCHAR
    WHERE s.sales_date <> 'Invalid_Date_String'
        AND (s.source = 'history' OR s.sales_date_only IS NOT NULL)
),
silver AS (SELECT * FROM loaded WHERE source = 'history'),
dated_silver AS (
    SELECT *, date_trunc('week', sales_date_only)::DATE AS week_start
    FROM silver
    WHERE sales_date_only IS NOT NULL
),
silver_rows AS (
    SELECT product_id, sales_id, sales_date, customer_id, quantity, discount, sales_date_only,
        product_name, category, base_price, supplier_id, inventory_date, stock_level,
        reorder_level, dynamic_unit_price, total_sale_amount, sales_channel, source
    FROM loaded
),
gold AS (
    SELECT
        sales_date_only,
        sum(total_sale_amount) AS daily_revenue,
        sum(quantity)::BIGINT AS units_sold,
        avg(dynamic_unit_price) AS average_selling_price
    FROM loaded
    GROUP BY ALL
),
category_days AS (
    SELECT d.category, d.sales_date_only, coalesce(sum(s.total_sale_amount), 0) AS revenue
    FROM (
        SELECT category, unnest((
            SELECT generate_series(min(sales_date_only), max(sales_date_only), INTERVAL 1 DAY)
            FROM dated_silver
        ))::DATE AS sales_date_only
        FROM (SELECT DISTINCT category FROM dated_silver)
    ) d
    LEFT JOIN dated_silver s
        ON s.category IS NOT DISTINCT FROM d.category AND s.sales_date_only = d.sales_date_only
    GROUP BY ALL
)

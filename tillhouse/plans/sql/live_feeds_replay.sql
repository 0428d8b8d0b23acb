WITH landed AS (
    SELECT *
    FROM live
    JOIN (SELECT file_name, min(arrived_at) AS arrived_at FROM file_arrivals GROUP BY ALL) USING (file_name)
),
changes AS (
    SELECT * FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
),
counts AS (
    SELECT *, coalesce(updated_at, TIMESTAMP '0001-01-01') AS known_from
    FROM all_counts WHERE snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, snapshot_date, updated_at ORDER BY update_id DESC
    ) = 1
),
judged AS (
    SELECT
        s.*,
        if(c.change_id IS NULL, p.base_price, if(c.is_deleted, NULL, c.base_price)) AS base_price,
        i.stock_level,
        i.reorder_level,
        coalesce(i.factor, 1) AS factor
    FROM landed s
    ASOF LEFT JOIN changes c ON c.product_id = s.product_id AND c.changed_at <= s.arrived_at
    ASOF LEFT JOIN counts i
        ON i.product_id = s.product_id
        AND i.snapshot_date = s.sales_date_only
        AND i.known_from <= s.arrived_at
    LEFT JOIN priced p ON p.product_id = s.product_id
)
SELECT
    file_name,
    sales_id,
    product_id,
    sales_date_only,
    CASE
        WHEN sales_date_only IS NULL THEN 'undated'
        WHEN base_price::VARCHAR NOT LIKE '%nan' THEN 'loaded'
        ELSE 'no_price'
    END AS outcome,
    if(outcome = 'loaded', base_price, NULL) AS base_price,
    if(outcome = 'loaded', stock_level, NULL) AS stock_level,
    if(outcome = 'loaded', reorder_level, NULL) AS reorder_level,
    if(outcome = 'loaded', base_price * factor, NULL) AS dynamic_unit_price,
    quantity * dynamic_unit_price * (1 - discount) AS total_sale_amount
FROM judged

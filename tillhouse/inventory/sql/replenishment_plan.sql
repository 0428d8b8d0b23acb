WITH latest AS (
    SELECT * FROM snapshots
    WHERE stock_level IS NOT NULL AND reorder_level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC) = 1
),
recent AS (
    SELECT product_id, sum(units) AS units
    FROM demand JOIN period ON snapshot_date > last_day - 28
    GROUP BY ALL
)
SELECT
    product_id, supplier_id, stock_level, reorder_level,
    coalesce(units, 0)::BIGINT AS units_28d,
    28 * stock_level / units AS days_of_cover,
    2 * reorder_level - stock_level AS order_units,
    row_number() OVER (
        PARTITION BY supplier_id ORDER BY days_of_cover NULLS LAST, units_28d DESC, product_id
    ) AS priority
FROM raw_products JOIN latest USING (product_id) LEFT JOIN recent USING (product_id)
WHERE stock_level < reorder_level

SELECT
    product_id, base_price, snapshot_date, stock_level, reorder_level,
    CASE
        WHEN factor > 1 THEN 'scarce'
        WHEN factor < 1 THEN 'overstock'
        ELSE 'base'
    END AS price_tier,
    base_price * coalesce(factor, 1) AS dynamic_unit_price
FROM priced LEFT JOIN snapshots USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC) = 1

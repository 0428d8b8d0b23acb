WITH complete AS (SELECT * FROM snapshots WHERE stock_level + reorder_level IS NOT NULL),
waits AS (
    SELECT low.product_id, filled.snapshot_date - min(low.snapshot_date) AS waited
    FROM (SELECT * FROM complete WHERE stock_level < reorder_level) low
    ASOF JOIN (SELECT * FROM complete WHERE stock_level >= reorder_level) filled
        ON low.product_id = filled.product_id AND low.snapshot_date < filled.snapshot_date
    GROUP BY low.product_id, filled.snapshot_date
)
SELECT
    supplier_id,
    count(*) AS n_restocks,
    avg(waited) AS average_days,
    median(waited) AS median_days,
    max(waited) AS longest_days,
    supplier_name
FROM waits JOIN raw_products USING (product_id) JOIN raw_suppliers USING (supplier_id)
GROUP BY ALL

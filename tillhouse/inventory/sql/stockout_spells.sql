SELECT
    empty.product_id,
    min(empty.snapshot_date) AS start_date,
    max(empty.snapshot_date) AS last_out_date,
    count(*) AS n_snapshots,
    filled.snapshot_date AS restock_date,
    filled.stock_level AS restock_level,
    filled.snapshot_date - min(empty.snapshot_date) AS days_to_restock
FROM (SELECT * FROM snapshots WHERE stock_level = 0) empty
ASOF LEFT JOIN (SELECT * FROM snapshots WHERE stock_level > 0) filled
    ON empty.product_id = filled.product_id AND empty.snapshot_date < filled.snapshot_date
GROUP BY empty.product_id, filled.snapshot_date, filled.stock_level

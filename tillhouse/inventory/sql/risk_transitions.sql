SELECT
    category,
    a.risk_status AS from_status,
    b.risk_status AS to_status,
    count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY category, a.risk_status) AS share
FROM snapshots a
JOIN snapshots b ON b.product_id = a.product_id AND b.snapshot_date = a.snapshot_date + 1
LEFT JOIN raw_products p ON p.product_id = a.product_id
GROUP BY category, a.risk_status, b.risk_status

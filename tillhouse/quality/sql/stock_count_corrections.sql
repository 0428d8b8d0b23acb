SELECT
    u.snapshot_date,
    count(*) FILTER (s.product_id IS NULL) AS n_added,
    count(s.product_id) AS n_restated,
    count(*) FILTER (u.factor <> s.factor) AS n_tier_changes,
    count(*) FILTER (u.risk_status <> s.risk_status) AS n_risk_changes,
    sum(u.stock_level - s.stock_level)::BIGINT AS net_units,
    avg(abs(u.stock_level - s.stock_level)) AS mean_absolute_units
FROM last_updates u
LEFT JOIN snapshots s ON s.product_id = u.product_id AND s.snapshot_date = u.snapshot_date
WHERE u.snapshot_date IS NOT NULL
GROUP BY ALL

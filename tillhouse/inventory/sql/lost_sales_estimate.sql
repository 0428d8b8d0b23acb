SELECT
    product_id,
    count(*) FILTER (stock_level = 0) AS out_days,
    count(*) FILTER (stock_level > 0) AS in_days,
    coalesce(sum(units) FILTER (stock_level = 0), 0)::BIGINT AS out_units,
    coalesce(sum(units) FILTER (stock_level > 0), 0)::BIGINT AS in_units,
    greatest(in_units * out_days - out_units * in_days, 0) / in_days AS lost_units,
    lost_units * base_price AS lost_revenue
FROM snapshots
JOIN priced USING (product_id)
LEFT JOIN demand USING (product_id, snapshot_date)
JOIN period ON snapshot_date BETWEEN first_day AND last_day
GROUP BY product_id, base_price
HAVING out_days > 0 AND in_days > 0

SELECT
    product_id,
    coalesce(units, 0)::BIGINT AS units_sold,
    average_stock,
    units_sold / nullif(average_stock, 0) AS turnover,
    average_stock * base_price AS average_stock_value,
    last_sale_date,
    (SELECT last_day FROM period) - last_sale_date AS idle_days
FROM priced
LEFT JOIN (
    SELECT product_id, sum(quantity) AS units,
        max(sales_date_only) FILTER (quantity > 0) AS last_sale_date
    FROM dated_silver
    GROUP BY ALL
) USING (product_id)
LEFT JOIN (
    SELECT product_id, avg(stock_level) AS average_stock
    FROM snapshots JOIN period ON snapshot_date BETWEEN first_day AND last_day
    GROUP BY ALL
) USING (product_id)

WITH risk AS (
    SELECT
        snapshot_date AS sales_date_only,
        count(*) FILTER (risk_status = 'OUT OF STOCK') AS n_out,
        count(*) FILTER (risk_status = 'HIGH RISK') AS n_high,
        count(*) FILTER (risk_status = 'HEALTHY') AS n_fine
    FROM snapshots
    GROUP BY ALL
)
SELECT
    sales_date_only AS report_date,
    daily_revenue, units_sold, average_selling_price,
    coalesce(n_out, 0) AS n_out_of_stock,
    coalesce(n_high, 0) AS n_high_risk,
    coalesce(n_fine, 0) AS n_healthy,
    sum(daily_revenue) OVER (PARTITION BY date_trunc('month', report_date) ORDER BY report_date)
        AS revenue_month_to_date
FROM gold FULL JOIN risk USING (sales_date_only)
WHERE sales_date_only IS NOT NULL
ORDER BY report_date DESC

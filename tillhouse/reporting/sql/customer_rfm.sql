WITH buyers AS (
    SELECT
        customer_id,
        segment,
        max(max(sales_date_only)) OVER () - max(sales_date_only) AS recency_days,
        count(DISTINCT sales_date_only) AS frequency,
        coalesce(sum(total_sale_amount), 0) AS monetary
    FROM dated_silver JOIN raw_customers USING (customer_id)
    GROUP BY customer_id, segment
)
SELECT
    * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY round(monetary, 5)) - 1) // n)::INTEGER AS m_score
FROM (SELECT *, count(*) OVER () AS n FROM buyers)

SELECT
    sales_date_only,
    count(*) AS n_resent,
    sum(quantity)::BIGINT AS units,
    sum(total_sale_amount) AS revenue
FROM (
    SELECT * FROM loaded
    QUALIFY row_number() OVER (
        PARTITION BY sales_id, sales_date, product_id, customer_id, quantity, discount
    ) > 1
)
GROUP BY ALL

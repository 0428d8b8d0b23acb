SELECT
    sales_date_only,
    CASE
        WHEN quantity IS NULL THEN 'missing_quantity'
        WHEN quantity < 0 THEN 'negative_quantity'
        WHEN quantity = 0 THEN 'zero_quantity'
        WHEN quantity >= 20 THEN 'bulk_quantity'
        WHEN discount IS NULL THEN 'missing_discount'
        WHEN discount < 0 OR discount > 1 THEN 'discount_out_of_range'
    END AS fault,
    count(*) AS n_sales,
    sum(quantity)::BIGINT AS units,
    sum(total_sale_amount) AS revenue
FROM loaded
WHERE fault IS NOT NULL
GROUP BY ALL

SELECT
    category,
    CASE
        WHEN stock_level IS NULL OR reorder_level IS NULL THEN 'no_stock_data'
        WHEN factor > 1 THEN 'scarce'
        WHEN factor < 1 THEN 'overstock'
        ELSE 'base'
    END AS price_tier,
    discount,
    count(*) AS n_sales,
    sum(quantity)::BIGINT AS units,
    sum(total_sale_amount) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY category, price_tier) AS share_of_tier
FROM silver
GROUP BY category, price_tier, discount

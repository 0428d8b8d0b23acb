WITH replayed AS (
    SELECT *, unnest([2, 3]) AS overstock_multiple
    FROM (
        SELECT *, unnest([0, 10, 20]) AS markdown_pct
        FROM (
            SELECT category, quantity, discount, base_price, stock_level, reorder_level,
                unnest([0, 10, 20, 30]) AS surcharge_pct
            FROM silver
        )
    )
)
SELECT
    surcharge_pct, markdown_pct, overstock_multiple, category,
    count(*) FILTER (stock_level < reorder_level) AS n_scarce,
    count(*) FILTER (
        stock_level >= reorder_level AND stock_level > overstock_multiple * reorder_level
    ) AS n_overstock,
    sum(quantity * (1 - discount) * base_price * CASE
        WHEN stock_level < reorder_level THEN 1 + surcharge_pct / 100
        WHEN stock_level > overstock_multiple * reorder_level THEN 1 - markdown_pct / 100
        ELSE 1
    END) AS revenue
FROM replayed
GROUP BY ALL

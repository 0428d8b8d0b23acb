SELECT sales_id, product_id, sales_date_only, base_price, stock_level, reorder_level,
    dynamic_unit_price
FROM silver

SELECT inventory_date, product_id, stock_level, reorder_level, risk_status FROM stock

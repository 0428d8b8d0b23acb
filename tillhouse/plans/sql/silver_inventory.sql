SELECT inventory_date, product_id, stock_level, reorder_level FROM stock

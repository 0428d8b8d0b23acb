SELECT sales_id, quantity, dynamic_unit_price, discount, total_sale_amount FROM silver

SELECT sales_id, sales_date_only, product_id, product_name, category, supplier_id, supplier_name,
    country, customer_id, customer_name, segment, quantity, dynamic_unit_price, total_sale_amount
FROM silver LEFT JOIN raw_customers USING (customer_id) LEFT JOIN raw_suppliers USING (supplier_id)

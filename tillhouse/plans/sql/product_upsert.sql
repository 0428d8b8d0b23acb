SELECT product_id, product_name, category, base_price, supplier_id, changed_at
FROM last_changes
WHERE NOT is_deleted AND base_price::VARCHAR NOT LIKE '%nan'
UNION ALL BY NAME
SELECT * FROM priced ANTI JOIN last_changes USING (product_id)

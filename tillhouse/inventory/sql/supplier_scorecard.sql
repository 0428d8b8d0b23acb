WITH records AS (SELECT supplier_id, risk_status FROM stock JOIN raw_products USING (product_id))
SELECT
    supplier_id, supplier_name, country,
    (SELECT count(*) FROM raw_products WHERE supplier_id = s.supplier_id) AS n_products,
    (SELECT count(*) FROM raw_products ANTI JOIN priced USING (product_id)
        WHERE supplier_id = s.supplier_id) AS n_unpriced,
    (SELECT sum(quantity)::BIGINT FROM silver WHERE supplier_id = s.supplier_id) AS units,
    (SELECT sum(total_sale_amount) FROM silver WHERE supplier_id = s.supplier_id) AS revenue,
    count(risk_status) AS n_stock_records,
    count(*) FILTER (risk_status = 'OUT OF STOCK') AS n_out_of_stock,
    count(*) FILTER (risk_status = 'HIGH RISK') AS n_high_risk,
    (n_out_of_stock + n_high_risk) / nullif(n_stock_records, 0) AS at_risk_share
FROM raw_suppliers s LEFT JOIN records USING (supplier_id)
GROUP BY supplier_id, supplier_name, country

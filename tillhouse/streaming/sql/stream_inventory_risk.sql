SELECT product_id, snapshot_date, stock_level, reorder_level, updated_at, risk_status,
    base_price * factor AS dynamic_unit_price
FROM all_counts LEFT JOIN priced USING (product_id)
WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY snapshot_date DESC, updated_at DESC NULLS LAST, update_id DESC
) = 1

SELECT
    inventory_date, product_id, stock_level, reorder_level, risk_status,
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN bool_or(update_id IS NULL) OVER (PARTITION BY inventory_date, product_id)
            THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM all_counts
QUALIFY row_number() OVER (
    PARTITION BY inventory_date, product_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
) = 1

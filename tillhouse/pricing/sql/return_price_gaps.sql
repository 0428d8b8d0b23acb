SELECT
    r.sales_id,
    r.customer_id,
    r.product_id,
    r.sales_date_only,
    r.quantity,
    r.dynamic_unit_price AS refund_price,
    p.sales_date_only AS purchase_date,
    p.dynamic_unit_price AS purchase_price,
    -r.quantity * (r.dynamic_unit_price - p.dynamic_unit_price) AS refunded_too_much
FROM (
    SELECT *, coalesce(sale_time, sales_date_only + TIME '23:59:59') AS moment
    FROM loaded WHERE quantity < 0 AND sales_date_only IS NOT NULL
) r
ASOF LEFT JOIN (
    SELECT *, coalesce(sale_time, sales_date_only::TIMESTAMP) AS moment
    FROM loaded WHERE quantity > 0 AND sales_date_only IS NOT NULL
) p ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.moment <= r.moment

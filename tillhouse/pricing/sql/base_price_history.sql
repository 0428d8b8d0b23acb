WITH states AS (
    SELECT product_id, changed_at,
        CASE WHEN is_deleted IS NOT TRUE AND base_price::VARCHAR NOT LIKE '%nan'
            THEN base_price
        END AS price
    FROM (SELECT * FROM product_updates UNION ALL BY NAME SELECT * FROM raw_products)
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM states
    WINDOW by_time AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER by_time = 1 OR price IS DISTINCT FROM lag(price) OVER by_time
)
SELECT
    product_id,
    row_number() OVER by_time AS version,
    price AS base_price,
    changed_at AS valid_from,
    lead(changed_at) OVER by_time AS valid_to
FROM starts
WINDOW by_time AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)

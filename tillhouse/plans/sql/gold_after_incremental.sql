SELECT * FROM gold ORDER BY sales_date_only DESC NULLS LAST

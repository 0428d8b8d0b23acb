WITH stored AS (SELECT * EXCLUDE (sales_channel, source) FROM silver_rows WHERE source = 'history'),
offered AS (SELECT * EXCLUDE (sales_channel, source) FROM silver_rows WHERE source = 'live')
SELECT * FROM stored
UNION ALL
(SELECT * FROM offered EXCEPT SELECT * FROM stored)

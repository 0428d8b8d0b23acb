SELECT * EXCLUDE (sales_channel, source) FROM silver_rows WHERE source = 'live'

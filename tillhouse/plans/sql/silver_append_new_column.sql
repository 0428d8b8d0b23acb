SELECT * EXCLUDE (source) FROM silver_rows

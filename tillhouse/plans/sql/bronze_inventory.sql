SELECT * FROM raw_inventory

"""Data quality audits of feed health and of the rows that the loads drop or repair."""

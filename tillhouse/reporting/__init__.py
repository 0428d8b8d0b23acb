"""Dashboard tables by day, category, product and customer."""

"""Models trained on sales and inventory. Predictive models are evaluated on held-out days."""

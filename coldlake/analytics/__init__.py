"""Reports on recommendations, orders and shipments, plus two predictive models."""

"""Models trained on historical payments to score new ones."""

"""Continuous forms of checkout, restock, catalogue append, sales totals and scoring."""

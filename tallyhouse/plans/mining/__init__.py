"""Data mining jobs that use exact algorithms on customer and product data."""

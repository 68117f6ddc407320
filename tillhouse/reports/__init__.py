"""Warehouse reporting: the six business reports, customer analytics, trends and approximate metrics."""

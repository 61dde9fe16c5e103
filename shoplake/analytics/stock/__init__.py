"""Warehouse inventory analytics, based on stock counts taken at irregular intervals."""

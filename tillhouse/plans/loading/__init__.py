"""Warehouse loading: staging, dimension and fact loads, and the jobs that orchestrate them."""

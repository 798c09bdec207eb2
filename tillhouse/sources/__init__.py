"""Data sources and sinks: extracts, warehouse tables, CSV files, databases and scratch storage."""

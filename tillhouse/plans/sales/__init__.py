"""Sales analysis: the wide table, labels, reports, dashboard tables and exports."""

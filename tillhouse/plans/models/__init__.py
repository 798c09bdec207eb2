"""Models trained on sales history and evaluated on holdout data."""

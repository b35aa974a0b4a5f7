"""Models trained on the tables, each evaluated on held-out data."""

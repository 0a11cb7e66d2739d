"""Data quality checks for deliveries, loads and the rollup store."""

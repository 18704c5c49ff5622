"""Data quality checks for source data before it is loaded into the warehouse."""

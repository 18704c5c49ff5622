"""The star schema and the ETL pipeline that refreshes it."""

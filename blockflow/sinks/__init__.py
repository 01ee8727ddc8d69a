"""Data sinks: Parquet tables, CSV snapshots and SQL warehouses."""

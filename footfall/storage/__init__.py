"""Storage for intermediate results and the Parquet tables that jobs maintain."""

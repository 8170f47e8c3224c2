"""I/O for CSV and Parquet files, warehouse tables, scratch storage and keyed tables."""

"""Reading and writing tables: Parquet folders, CSV, JSON reports and managed tables."""

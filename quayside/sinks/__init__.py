"""Writers: Parquet and CSV folders, catalog tables (replace, append, merge)."""

"""Table readers and writers: Parquet, CSV with headers, raw extracts and keyed stores."""

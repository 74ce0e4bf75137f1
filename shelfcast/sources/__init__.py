"""Reading and writing: Parquet tables, delimited feeds, the raw price list, reports."""

"""Writers: Parquet, partitioned and CSV datasets, text lines, JDBC tables."""

"""Writers for CSV, ordered text and Parquet tables."""

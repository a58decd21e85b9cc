"""Sources and sinks: raw Parquet tables, landing CSV files and lakehouse tables."""

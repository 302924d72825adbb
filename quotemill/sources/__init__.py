"""Sources and sinks: raw feed files, Parquet tables and relational databases."""

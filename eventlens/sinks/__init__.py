"""Output sinks: Parquet directories and tables, message topics and the console."""

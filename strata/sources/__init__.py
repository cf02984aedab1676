"""Sources and sinks: Parquet tables, catalog tables, the text action log."""

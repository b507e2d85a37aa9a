"""Sources and sinks: Parquet tables, CSV ingest and export, the model store."""

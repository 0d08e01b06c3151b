"""Sources and sinks: Parquet tables, CSV exports, the warehouse extract, model bundles."""

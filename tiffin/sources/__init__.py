"""Sources and sinks: landed Parquet tables, CSV exports, CSV reports."""

"""Data sources and sinks: table schemas, Parquet catalogues, JSON exports, files and archives."""

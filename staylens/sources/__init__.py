"""Sources and sinks: declared-schema scans of the listing tables, CSV and Parquet sinks,
stored-page parsing and model persistence."""

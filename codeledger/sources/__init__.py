"""Sources and sinks: declared-schema table scans, sheet reading, Parquet and CSV outputs, JDBC reads."""

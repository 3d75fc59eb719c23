"""Sources and sinks: tables, CSV files, message topics and the underlying shared storage."""

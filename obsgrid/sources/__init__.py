"""Sources and sinks: hosts, station CSV files, zip archives, tables and nested records."""

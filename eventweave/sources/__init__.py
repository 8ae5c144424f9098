"""Sources and sinks: staged tables, raw JSON files, CSV text and JDBC."""

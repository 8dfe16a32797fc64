"""Sources and sinks: staged files, catalog tables and JDBC databases."""

"""Sources and sinks: files, databases over JDBC, catalog tables and shared views."""

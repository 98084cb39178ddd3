"""Sources and sinks: fact tables, the JSON delivery log, CSV, JDBC, warehouse."""

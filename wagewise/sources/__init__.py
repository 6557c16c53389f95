"""Table access (scans, JDBC) and sinks (tables, versions, CSV extracts)."""

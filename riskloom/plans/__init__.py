"""Jobs: read tables, run operators, write snapshots, appends and extracts."""

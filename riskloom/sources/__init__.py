"""Typed table readers, landed bar-file parsing and CSV / JDBC input and output."""

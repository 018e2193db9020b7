"""Structured Streaming jobs over landed bar files and appended forecasts."""

"""Structured Streaming jobs that keep rollups and the cleaned table current
as delivery files land."""

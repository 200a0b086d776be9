"""Readers and writers for the feed, the lookups and the cleaned table."""

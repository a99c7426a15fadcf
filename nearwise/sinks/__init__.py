"""Sinks for search results and rejected input records."""

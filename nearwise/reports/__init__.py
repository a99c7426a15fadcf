"""Operational reports on input data, indexes and search results."""

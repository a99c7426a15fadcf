"""Readers for vectors in CSV shards, catalog tables and feeds."""

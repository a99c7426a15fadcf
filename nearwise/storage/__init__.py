"""Persistent storage for checkpoints, models, indexes and result lists."""

"""Structured Streaming jobs.

Each function starts its queries and returns them. By default they process all available data and
then stop, which suits scheduled runs; pass ``every="10 seconds"`` to keep them running. In both
modes, restarting a job with the same ``progress`` checkpoint location resumes where it stopped.
"""

"""Structured Streaming jobs. Each takes a streaming DataFrame and an output directory, and returns the running query.

The checkpoint is stored in the output directory, so restarting a job there resumes it without data loss or
duplicates. By default a job processes the available data and stops; with a trigger `interval` it keeps running.
"""

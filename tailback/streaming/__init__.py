"""Structured Streaming jobs: the producer, the consumer and the live views.

The ``sql`` directory has a DuckDB reference query for each non-approximate job's final result.
"""

"""Incremental jobs on Structured Streaming (file sources, ``foreachBatch``, state)."""

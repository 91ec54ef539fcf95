"""Incremental quality counts over rows that arrive as a stream."""

"""Incremental jobs over the capture stream."""

"""Structured Streaming jobs: incremental landing and continuously kept counts."""

"""Schemas, readers and writers for input tables and published results."""

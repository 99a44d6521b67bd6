"""Whole jobs: read the tables under a data folder, run operators, publish."""

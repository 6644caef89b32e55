"""Whole jobs: read the tables, run operators, write outputs."""

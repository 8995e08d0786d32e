"""Queries that parse, validate and repair text files."""

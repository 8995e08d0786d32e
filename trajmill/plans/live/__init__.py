"""Queries that read their tables as streams."""

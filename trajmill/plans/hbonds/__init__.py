"""Queries on hydrogen bonds, computed from coordinates or read from stored count series."""

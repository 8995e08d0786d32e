"""Queries that run jobs end to end, write their output files and return the result rows."""

"""Queries on structure and motion: validation, fitting, fluctuation and principal components."""

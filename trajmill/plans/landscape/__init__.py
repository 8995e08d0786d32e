"""Queries on the free-energy landscapes of the stored principal-component series."""

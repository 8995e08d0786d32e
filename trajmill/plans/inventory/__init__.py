"""Queries on the campaign directory: system discovery, missing inputs and failed runs."""

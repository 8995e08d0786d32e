"""Analyses implemented as DataFrame transformations that process all systems in a single query plan."""

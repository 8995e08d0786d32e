"""Readers for the campaign's tables, directory tree and text file formats."""

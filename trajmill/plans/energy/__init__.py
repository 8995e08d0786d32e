"""Queries on binding energy, per frame, per residue and across hits and targets."""

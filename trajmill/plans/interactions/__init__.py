"""Queries on ligand-protein interactions: contacts, fingerprints, occupancy and derived analyses."""

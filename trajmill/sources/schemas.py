"""Declared schemas of the campaign tables. Lengths are in nm and energies in kcal/mol."""

_SYSTEM_SCHEMA = "target string, hit string"
_VERSIONED_FILE_SCHEMA = (
    f"{_SYSTEM_SCHEMA}, file_name string, modified_at timestamp, content string"
)

SCHEMAS = {
    "campaign_targets": "target string, fix_topology boolean",
    "interaction_rules": "interaction string, role_lig string, role_prot string, max_dist double, min_angle double",
    "file_listing": "path string, is_dir boolean, size_bytes bigint, modified_at timestamp",
    "setup_files": _VERSIONED_FILE_SCHEMA,
    "xvg_files": _VERSIONED_FILE_SCHEMA,
    "decomp_files": f"{_SYSTEM_SCHEMA}, modified_at timestamp, content string",
    "solver_logs": f"log_id bigint, {_SYSTEM_SCHEMA}, job string, logged_at timestamp, raw_line binary",
    "topology_atoms": (
        f"{_SYSTEM_SCHEMA}, atom_id bigint, atom_name string, resname string, resid int, chain string, "
        "mol_id bigint, mass double, roles array<string>, bonded_to bigint"
    ),
    "traj_frames": f"{_SYSTEM_SCHEMA}, frame bigint, time_ps double, lx double, ly double, lz double, written_at timestamp",
    "atom_positions": f"{_SYSTEM_SCHEMA}, frame bigint, atom_id bigint, x double, y double, z double",
    "fingerprint_cells": f"{_SYSTEM_SCHEMA}, frame bigint, ligand string, residue string, interaction string",
    "energy_terms": f"{_SYSTEM_SCHEMA}, frame bigint, component string, term string, energy double, computed_at timestamp",
}

"""File and directory names used in a campaign.

Inputs are stored in ``<target>/<hit>/`` and analysis results in ``<result folder>/<target>/<hit>/``.
"""

from pyspark.sql import Column

INDEX_FILE = "index.ndx"
TOPOLOGY_FILE = "topol.top"
REPAIRED_TOPOLOGY_FILE = "topol_fixed.top"
STRUCTURE_FILES = "frame*.pdb"
DECOMPOSITION_FILE = "FINAL_DECOMP_MMPBSA.dat"
HBOND_COUNT_FILE = "total_hbonds.xvg"
PROJECTION_FILES = {"pc1": "pc1.xvg", "pc2": "pc2.xvg"}
RMSF_FILES = {
    "protein": "rmsf_protein.xvg",
    "calpha": "rmsf_calpha.xvg",
    "backbone": "rmsf_backbone.xvg",
}

# Input files required by each analysis.
REQUIRED_FILES = {
    "binding_energy": [INDEX_FILE, "md.tpr", "md_fit.xtc", TOPOLOGY_FILE],
    "hbonds": [INDEX_FILE, "md.tpr", "md_fit.xtc"],
    "landscape": [INDEX_FILE, "md.tpr", "md.xtc"],
    "occupancy": [STRUCTURE_FILES, "md.tpr", "md_center.xtc"],
    "rmsf": ["md.tpr", "md_fit.xtc"],
}

# Output folder for each analysis.
RESULT_FOLDERS = {
    "binding_energy": "MMPBSACal",
    "centring": "Centred",
    "charts": "Charts",
    "hbonds": "HBonds",
    "landscape": "FEL",
    "occupancy": "Occupancy",
    "residue_ranking": "ResidueRanking",
    "rmsf": "RMSF",
    "shortlist": "Shortlist",
}

# Completion marker for each resumable analysis: a system is finished if this file exists.
MARKER_FILES = {
    "binding_energy": "FINAL_RESULTS_MMPBSA.dat",
    "hbonds": HBOND_COUNT_FILE,
    "landscape": "pc12_gibbs.png",
}


def name_matches(file_name: Column, *patterns: str) -> Column:
    """Check whether a file name matches any of the case-sensitive ``patterns``, each with up to one ``*`` wildcard."""
    is_match = file_name.isin([pattern for pattern in patterns if "*" not in pattern])
    for prefix, wildcard, suffix in (pattern.partition("*") for pattern in patterns):
        if wildcard:
            is_match |= file_name.rlike(rf"(?s)\A\Q{prefix}\E.*\Q{suffix}\E\z")
    return is_match

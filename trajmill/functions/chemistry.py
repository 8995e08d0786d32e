"""Atom selections and residue labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trajmill.functions.numeric import is_finite

# Three-letter codes of the twenty standard amino acids.
AMINO_ACIDS = tuple(
    "ALA ARG ASN ASP CYS GLN GLU GLY HIS ILE LEU LYS MET PHE PRO SER THR TRP TYR VAL".split()
)

# Force field names for histidine protonation states, disulfide-bonded cysteine and phosphotyrosine.
MODIFIED_RESIDUES = ("HID", "HIE", "HIP", "CYX", "PTR")

# Default residue name of the ligand.
LIGAND_NAME = "MOL"

# Force field residue names for water.
WATER_NAMES = ("SOL", "WAT", "HOH", "TIP3")

# Upper bound on hydrogen mass, allowing for hydrogen mass repartitioning (used to enable longer time steps).
MAX_HYDROGEN_MASS = 4.5

# Default zero-based group numbers in a system's index file.
PROTEIN_GROUP = 1
CALPHA_GROUP = 3
BACKBONE_GROUP = 4
LIGAND_GROUP = 13
COMPLEX_GROUP = 20

# Names of the groups for which RMSF profiles are computed.
SELECTION_NAMES = {
    PROTEIN_GROUP: "protein",
    CALPHA_GROUP: "calpha",
    BACKBONE_GROUP: "backbone",
}


def is_protein(protein_names: Sequence[str] = AMINO_ACIDS) -> Column:
    """Check whether ``resname`` is in ``protein_names``."""
    return F.col("resname").isin(list(protein_names))


def is_ligand(ligand_name: str) -> Column:
    """Check whether ``resname`` equals ``ligand_name``."""
    return F.col("resname") == ligand_name


def is_water() -> Column:
    """Check whether ``resname`` is in ``WATER_NAMES``."""
    return F.col("resname").isin(*WATER_NAMES)


def has_role(role: str) -> Column:
    """Check whether an atom has the given chemical role. False for untyped atoms; never null."""
    return F.coalesce(F.array_contains("roles", role), F.lit(False))


def is_heavy() -> Column:
    """Check that an atom is not a hydrogen or a massless site. Untyped atoms are classified by mass. Never null."""
    return has_role("heavy") | (
        F.isnull("roles") & is_finite("mass") & (F.col("mass") > MAX_HYDROGEN_MASS)
    )


def residue_label() -> Column:
    """Build a label such as ``ALA10`` from ``resname`` and ``resid``."""
    return F.concat("resname", F.col("resid").cast("string"))


def residue_label_with_chain() -> Column:
    """Build a label such as ``ALA10.A``, or ``ALA10`` if the atom has no chain."""
    return F.concat_ws(".", residue_label(), F.nullif(F.col("chain"), F.lit("")))


def strip_chain(label: Column | str) -> Column:
    """Remove the chain suffix from a label, e.g. ``ALA10.A`` becomes ``ALA10``."""
    return F.substring_index(label, ".", 1)


def normalize_residue_label(raw_label: Column | str) -> Column:
    """Convert an energy solver label such as ``R:A:TYR:763`` to ``TYR763``. Labels without colons are unchanged."""
    return F.replace(F.substring_index(raw_label, ":", -2), F.lit(":"), F.lit(""))

"""Backbone torsion angles, which describe each residue's conformation and flexibility without structural alignment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajmill.functions.geometry import (
    vector_to_columns,
    periodic_offset,
    dihedral_angle,
    vector,
)
from trajmill.keys import ATOM, BOX, FRAME, PARTITIONED_FRAME, XYZ
from trajmill.operators.selections import RESIDUE_KEYS, LOCAL_RESIDUE_KEYS
from trajmill.operators.trajectories import Trajectories

BACKBONE_ATOMS = ["N", "CA", "C"]


def compute_backbone_angles(trajectories: Trajectories) -> DataFrame:
    """Compute ``phi`` and ``psi`` in radians for each valid frame and each residue that has all ``BACKBONE_ATOMS``.

    Modified residues are therefore included regardless of name. An angle is null at a chain terminus, at a gap in
    residue numbering, or if three of its atoms are collinear. For duplicate atom names, the lowest atom ID is used.
    """
    backbone_atoms = trajectories.atoms.filter(F.col("atom_name").isin(BACKBONE_ATOMS))
    coordinates = [
        F.min_by(axis, F.when(F.col("atom_name") == name, F.col("atom_id"))).alias(
            f"{name}_{axis}"
        )
        for name in BACKBONE_ATOMS
        for axis in XYZ
    ]
    residues = (
        trajectories.place(
            backbone_atoms.select(*ATOM, *LOCAL_RESIDUE_KEYS, "atom_name")
        )
        .groupBy(*PARTITIONED_FRAME, *LOCAL_RESIDUE_KEYS)
        .agg(
            F.min("atom_id").alias("first_atom"),
            *[F.first(edge).alias(edge) for edge in BOX],
            *coordinates,
        )
        .dropna(subset=[f"{name}_x" for name in BACKBONE_ATOMS])
    )

    chain_window = Window.partitionBy(*PARTITIONED_FRAME, "mol_id").orderBy(
        "first_atom"
    )
    neighbours = {}
    for prefix, name, step in [("before_", "C", -1), ("after_", "N", 1)]:
        is_bonded = (
            F.lead("resid", step).over(chain_window)
            == F.col("resid").cast("long") + step
        )
        position = [
            F.when(is_bonded, F.lead(component, step).over(chain_window))
            for component in vector(f"{name}_")
        ]
        neighbours |= vector_to_columns(position, prefix)

    positions = [vector(prefix) for prefix in ("before_", "N_", "CA_", "C_", "after_")]
    offsets = {}
    for index in range(4):
        offsets |= vector_to_columns(
            periodic_offset(positions[index], positions[index + 1]), f"bond{index}_"
        )
    bonds = [vector(f"bond{index}_") for index in range(4)]
    angles = [
        dihedral_angle(*bonds[:3]).alias("phi"),
        dihedral_angle(*bonds[1:]).alias("psi"),
    ]
    return (
        residues.withColumns(neighbours)
        .withColumns(offsets)
        .select(*FRAME, *LOCAL_RESIDUE_KEYS, *angles)
    )


def compute_circular_means(angles: DataFrame) -> DataFrame:
    """Compute each residue's circular means (in degrees) and order parameters from :func:`compute_backbone_angles`.

    The order parameter is the mean resultant length: 1 for a rigid angle, and near 0 for one that rotates freely.
    """
    statistics = []
    for name in ("phi", "psi"):
        mean_sin = F.avg(F.sin(name))
        mean_cos = F.avg(F.cos(name))
        statistics.append(F.degrees(F.atan2(mean_sin, mean_cos)).alias(f"mean_{name}"))
        statistics.append(F.hypot(mean_sin, mean_cos).alias(f"{name}_order"))
    return angles.groupBy(*RESIDUE_KEYS).agg(
        F.count("*").alias("n_frames"), *statistics
    )

"""Solvent analyses: ligand hydration shells and water bridges between the ligand and the protein.

Both analyses put the solute on the ligand side of the distance join, which is replicated across cells,
and the far more numerous water atoms on the side that is not replicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajmill.functions.chemistry import (
    AMINO_ACIDS,
    has_role,
    is_heavy,
    is_ligand,
    is_protein,
    is_water,
)
from trajmill.functions.numeric import ps_to_ns
from trajmill.keys import ATOM, FRAME, PARTITIONED_FRAME, SYSTEM
from trajmill.operators.contacts import (
    add_hydrogen_rows,
    find_close_pairs,
    with_occupancy,
)
from trajmill.operators.hbonds import MAX_ANGLE, donor_acceptor_pairs
from trajmill.operators.selections import RESIDUE_KEYS, LOCAL_RESIDUE_KEYS
from trajmill.operators.trajectories import Trajectories
from trajmill.skew import skew_join

# Outer radii of the first two hydration shells, in nm.
FIRST_SHELL, SECOND_SHELL = 0.34, 0.5


def count_hydration_shell_waters(
    trajectories: Trajectories, ligand_name: str
) -> DataFrame:
    """Count the water molecules in the ligand's first and second hydration shells for each valid frame.

    Each molecule is counted once, by its minimum heavy-atom distance to the ligand.
    Systems without water or without a ligand are omitted, since a count of 0 would be misleading.
    """
    on_ligand = is_ligand(ligand_name)
    system_window = Window.partitionBy(*SYSTEM)
    sites = trajectories.store_selection(
        trajectories.atoms.filter(is_heavy() & (on_ligand | is_water()))
        .select(*ATOM, "mol_id", on_ligand.alias("on_ligand"))
        .withColumn(
            "has_both",
            F.min("on_ligand").over(system_window)
            < F.max("on_ligand").over(system_window),
        )
        .filter("has_both")
        .drop("has_both")
    )
    in_first_shell = F.col("distance") <= FIRST_SHELL
    counts = (
        find_close_pairs(trajectories.place(sites), SECOND_SHELL, ["mol_id"])
        .groupBy(*PARTITIONED_FRAME, "prot.mol_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy(*FRAME)
        .agg(
            F.count_if(in_first_shell).alias("n_first_shell"),
            F.count_if(~in_first_shell).alias("n_second_shell"),
        )
    )
    frames = skew_join(
        trajectories.sound_frames(),
        sites.select(*SYSTEM).distinct(),
        SYSTEM,
        ["frame"],
        "left_semi",
    )
    frame_times = frames.select(*FRAME, ps_to_ns().alias("time_ns"))
    return frame_times.join(counts, FRAME, "left").fillna(
        0, ["n_first_shell", "n_second_shell"]
    )


def find_water_bridges(
    trajectories: Trajectories,
    ligand_name: str,
    protein_names: Sequence[str] = AMINO_ACIDS,
) -> DataFrame:
    """Find protein residues bridged to the ligand by a single water molecule that is hydrogen-bonded to both.

    Returns, per residue, the number of frames with a bridge (``n_present``), their fraction of the valid frames
    (``occupancy``), and the mean number of bridging waters in those frames (``mean_waters``).
    """
    is_solute = is_ligand(ligand_name) | is_protein(protein_names)
    polar_atoms = trajectories.atoms.filter(
        (is_solute | is_water()) & (has_role("donor") | has_role("acceptor"))
    ).select(
        *ATOM,
        is_solute.alias("on_ligand"),
        has_role("donor").alias("is_donor"),
        has_role("acceptor").alias("is_acceptor"),
        F.struct(*LOCAL_RESIDUE_KEYS).alias("residue"),
    )
    sites = trajectories.store_selection(
        add_hydrogen_rows(polar_atoms, trajectories.atoms, F.col("is_donor"))
    )
    hbonds = donor_acceptor_pairs(trajectories.place(sites), "residue").filter(
        F.col("angle") <= MAX_ANGLE
    )

    solute_residue = F.col("lig.residue")
    is_ligand_bond = solute_residue["resname"] == ligand_name
    bridged_residues = (
        hbonds.groupBy(*PARTITIONED_FRAME, F.col("prot.residue.mol_id").alias("water"))
        .agg(
            F.bool_or(is_ligand_bond).alias("holds_ligand"),
            F.collect_set(F.when(~is_ligand_bond, solute_residue)).alias("residues"),
        )
        .filter("holds_ligand")
        .select(*PARTITIONED_FRAME, F.inline("residues"))
        .groupBy(*PARTITIONED_FRAME, *LOCAL_RESIDUE_KEYS)
        .count()
        .groupBy(*RESIDUE_KEYS)
        .agg(F.count("*").alias("n_present"), F.avg("count").alias("mean_waters"))
    )
    return with_occupancy(bridged_residues, trajectories.sound_frames())

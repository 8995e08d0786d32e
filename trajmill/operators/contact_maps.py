"""Contact-based structural metrics: native ligand contacts and residue-residue contact maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.functions.chemistry import (
    AMINO_ACIDS,
    residue_label_with_chain,
    is_heavy,
    is_protein,
)
from trajmill.functions.numeric import ps_to_ns
from trajmill.keys import ATOM, FRAME, PARTITIONED_FRAME, SYSTEM
from trajmill.operators.contacts import (
    CONTACT_CUTOFF,
    find_close_pairs,
    select_ligand_and_protein,
    with_occupancy,
)
from trajmill.operators.trajectories import Trajectories
from trajmill.scratch import materialize
from trajmill.skew import skew_join

# Two residues are in contact if their C-alpha atoms are within this distance, in nm.
CALPHA_CUTOFF = 0.8
# Same-chain residues with a sequence separation below this are always within the cutoff, so they are excluded.
MIN_SEPARATION = 3


def compute_native_contacts(
    trajectories: Trajectories,
    ligand_name: str,
    protein_names: Sequence[str] = AMINO_ACIDS,
) -> DataFrame:
    """Count retained and new contacts per valid frame, with ``kept_share`` as the retained fraction of ``n_native``.

    A contact is a ligand-protein heavy atom pair, and is native if it exists in the valid frame closest to time
    zero. Systems with no native contacts are dropped. Native partners are attached to each protein atom before
    the distance join, so contacts are counted within their partition and never shuffled.
    """
    heavy_atoms = select_ligand_and_protein(
        trajectories.atoms.filter(is_heavy()), ligand_name, protein_names
    )
    heavy_atoms = heavy_atoms.select(*ATOM, "on_ligand")
    native_pairs = find_close_pairs(
        trajectories.place(heavy_atoms, trajectories.time_zero_frames()),
        CONTACT_CUTOFF,
        ["atom_id"],
    )
    native_partners = native_pairs.groupBy(*SYSTEM, "prot.atom_id").agg(
        F.collect_set("lig.atom_id").alias("partners")
    )
    atoms_with_partners = materialize(heavy_atoms.join(native_partners, ATOM, "left"))

    is_native = F.array_contains("prot.partners", F.col("lig.atom_id")).eqNullSafe(True)
    frame_counts = (
        find_close_pairs(
            trajectories.place(atoms_with_partners),
            CONTACT_CUTOFF,
            ["atom_id", "partners"],
        )
        .groupBy(
            *PARTITIONED_FRAME,
            F.col("lig.atom_id").alias("ligand_atom"),
            "prot.atom_id"
        )
        .agg(F.bool_or(is_native).alias("is_native"))
        .groupBy(*FRAME)
        .agg(
            F.count_if("is_native").alias("n_kept"),
            F.count_if(~F.col("is_native")).alias("n_new"),
        )
    )
    native_counts = (
        atoms_with_partners.select(*SYSTEM, F.explode("partners"))
        .groupBy(*SYSTEM)
        .agg(F.count("*").alias("n_native"))
    )
    return (
        skew_join(trajectories.sound_frames(), native_counts, SYSTEM, ["frame"])
        .select(*FRAME, ps_to_ns().alias("time_ns"), "n_native")
        .join(frame_counts, FRAME, "left")
        .fillna(0, ["n_kept", "n_new"])
        .withColumn("kept_share", F.col("n_kept") / F.col("n_native"))
    )


def compute_residue_contacts(
    trajectories: Trajectories, protein_names: Sequence[str] = AMINO_ACIDS
) -> DataFrame:
    """Return one row per residue pair that is in contact in any frame, identified by C-alpha atom IDs and labels.

    ``n_present`` counts the frames with the contact, ``mean_distance`` averages over them, and ``occupancy`` is their
    fraction of the valid frames. Only spatial neighbours are joined, so cost is linear in protein size, not quadratic.
    """
    calpha_atoms = trajectories.atoms.filter(
        is_protein(protein_names) & (F.col("atom_name") == "CA")
    )
    positions = trajectories.place(
        calpha_atoms.select(
            *ATOM, "mol_id", "resid", residue_label_with_chain().alias("label")
        )
    )
    self_join_input = positions.withColumn("on_ligand", F.explode(F.lit([True, False])))
    left, right = F.col("lig"), F.col("prot")
    separation = F.abs(left["resid"].cast("long") - right["resid"])
    is_nonlocal = (left["mol_id"] != right["mol_id"]) | (separation >= MIN_SEPARATION)
    pair_cols = {"atom_a": left["atom_id"], "atom_b": right["atom_id"]}
    pair_cols |= {"residue_a": left["label"], "residue_b": right["label"]}
    pairs = (
        find_close_pairs(
            self_join_input, CALPHA_CUTOFF, ["atom_id", "mol_id", "resid", "label"]
        )
        .filter((left["atom_id"] < right["atom_id"]) & is_nonlocal)
        .withColumns(pair_cols)
        .groupBy(*PARTITIONED_FRAME, *pair_cols)
        .agg(F.min("distance").alias("distance"))
        .groupBy(*SYSTEM, *pair_cols)
        .agg(F.count("*").alias("n_present"), F.avg("distance").alias("mean_distance"))
    )
    return with_occupancy(pairs, trajectories.sound_frames())

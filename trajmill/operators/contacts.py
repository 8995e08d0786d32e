"""Ligand-protein distance join and the interactions derived from it.

A *site* is an atom included in a neighbour search; ``on_ligand`` distinguishes ligand from protein sites.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from trajmill.functions import chemistry
from trajmill.functions.geometry import (
    angle_between,
    periodic_offset,
    squared_norm,
    vector,
    vector_from_struct,
)
from trajmill.functions.numeric import clamp, ps_to_ns
from trajmill.keys import ATOM, BOX, FRAME, PARTITIONED_FRAME, SYSTEM, XYZ
from trajmill.operators.ordering import OrderedGroups, find_consecutive_runs
from trajmill.operators.selections import RESIDUE_KEYS, LOCAL_RESIDUE_KEYS
from trajmill.operators.trajectories import Trajectories
from trajmill.skew import skew_join

# Two atoms within this distance, in nm, are in contact.
CONTACT_CUTOFF = 0.45

# Minimum grid cell width, as a multiple of the cutoff. Wider cells mean fewer rows to sort but more distances to test.
CELL_SIZE_IN_CUTOFFS = 3
MAX_CELLS_PER_AXIS = 2**20


def find_close_pairs(
    site_positions: DataFrame, cutoff: float, fields: list[str]
) -> DataFrame:
    """Find pairs of ligand and protein sites within ``cutoff``, under periodic boundary conditions.

    Returns the frame, its box, the ``distance``, and the structs ``lig`` and ``prot`` with each site's
    coordinates and ``fields``.

    The box is divided into grid cells a few cutoffs wide. A protein site belongs to one cell, and a ligand site
    is replicated to the cells its cutoff sphere overlaps (at most eight), so each pair is compared once and the
    cost scales only with the number of neighbours. Cells never span frames, so no shuffle is needed.
    """
    search_radius = max(cutoff, 0.0) + 1e-9
    on_ligand = F.col("on_ligand")
    n_cells = F.col("n_cells")
    grid_coord = F.col("place")
    cells = site_positions.withColumn("cell", F.lit(0))
    for coord, box_length in zip(vector(), map(F.col, BOX)):
        grid_radius = F.when(
            on_ligand & (n_cells > 1), search_radius * n_cells / box_length
        ).otherwise(0.0)
        cells = (
            cells.withColumn(
                "n_cells",
                clamp(
                    F.floor(box_length / (CELL_SIZE_IN_CUTOFFS * search_radius)),
                    1,
                    MAX_CELLS_PER_AXIS,
                ),
            )
            .withColumn(
                "place", (coord / box_length - F.rint(coord / box_length)) * n_cells
            )
            .withColumn(
                "index",
                F.explode(
                    F.sequence(
                        F.floor(grid_coord - grid_radius),
                        F.floor(grid_coord + grid_radius),
                    )
                ),
            )
            .withColumn("cell", F.col("cell") * n_cells + F.pmod("index", n_cells))
        )

    site = F.struct(*XYZ, *fields)
    nearby_ligand_sites = F.collect_list(F.when(on_ligand, site)).over(
        _frame_window("cell")
    )
    return (
        cells.withColumn("nearby", nearby_ligand_sites)
        .filter(~on_ligand)
        .select(
            *PARTITIONED_FRAME,
            *BOX,
            F.explode("nearby").alias("lig"),
            site.alias("prot"),
        )
        .withColumn(
            "distance",
            F.sqrt(squared_norm(periodic_offset(vector("lig."), vector("prot.")))),
        )
        .filter(F.col("distance") <= cutoff)
    )


def add_hydrogen_rows(
    sites: DataFrame, atoms: DataFrame, needs_hydrogens: Column
) -> DataFrame:
    """Append the hydrogens bonded to sites matching ``needs_hydrogens``, so one pass reads coordinates for both."""
    sites = sites.withColumn("carrier", F.col("atom_id"))
    # Force a sort-merge join: topologies compress so well that the planner, which estimates from file size,
    # might broadcast one that is too large.
    parent_sites = sites.filter(needs_hydrogens).hint("merge")
    bonded_atoms = atoms.select(*ATOM, F.col("bonded_to").alias("carrier"))
    hydrogens = bonded_atoms.join(parent_sites, [*SYSTEM, "carrier"], "left_semi")
    return sites.unionByName(hydrogens, allowMissingColumns=True)


def collect_hydrogens(positions: DataFrame) -> DataFrame:
    """Collect the coordinates of the rows added by :func:`add_hydrogen_rows` into a ``hydrogens`` array per site."""
    is_hydrogen = F.isnull("on_ligand")
    hydrogens = F.collect_list(F.when(is_hydrogen, F.struct(*XYZ))).over(
        _frame_window("carrier")
    )
    return positions.withColumn("hydrogens", hydrogens).filter(~is_hydrogen)


def angle_at(vertex: Column, a: Column, b: Column) -> Column:
    """Return the angle in degrees at ``vertex`` between the nearest periodic images of sites ``a`` and ``b``."""
    origin = vector_from_struct(vertex)
    return angle_between(
        periodic_offset(origin, vector_from_struct(a)),
        periodic_offset(origin, vector_from_struct(b)),
    )


def find_ligand_contacts(
    trajectories: Trajectories, ligand_name: str, cutoff: float = CONTACT_CUTOFF
) -> DataFrame:
    """Return all ligand-protein atom pairs within ``cutoff`` in every valid frame."""
    sites = select_ligand_and_protein(trajectories.atoms, ligand_name).select(
        *ATOM, "on_ligand"
    )
    pairs = find_close_pairs(trajectories.place(sites), cutoff, ["atom_id"])
    atom_id_cols = [
        F.col("lig.atom_id").alias("ligand_atom"),
        F.col("prot.atom_id").alias("protein_atom"),
    ]
    return (
        pairs.select(*FRAME, "stretch", *atom_id_cols, "distance")
        .distinct()
        .drop("stretch")
    )


def interaction_fingerprint(
    trajectories: Trajectories,
    interaction_rules: DataFrame,
    ligand_name: str,
    protein_names: Sequence[str] = chemistry.AMINO_ACIDS,
    label: Column | None = None,
) -> DataFrame:
    """Return one row per frame, ligand, residue and ``interaction`` for which some atom pair satisfies the rule.

    A rule specifies the roles of both atoms, a maximum distance and, for hydrogen bonds, a minimum angle at the
    hydrogen. The rule table is configuration, one row per interaction type, and is inlined into the query plan.
    ``label`` identifies an atom's residue; the default format is ``ALA10.A``.
    """
    rules = [
        rule for rule in interaction_rules.collect() if not math.isnan(rule.max_dist)
    ]
    on_ligand = F.col("on_ligand")

    def matching_rule_ids(role_column: str) -> Column:
        rule_ids = [
            F.when(chemistry.has_role(rule[role_column]), rule_id)
            for rule_id, rule in enumerate(rules)
        ]
        return F.array_compact(F.array(*rule_ids).cast("array<int>"))

    sites = (
        select_ligand_and_protein(trajectories.atoms, ligand_name, protein_names)
        .withColumn(
            "rules",
            F.when(on_ligand, matching_rule_ids("role_lig")).otherwise(
                matching_rule_ids("role_prot")
            ),
        )
        .filter(F.size("rules") > 0)
        .select(
            *ATOM,
            "on_ligand",
            "rules",
            (chemistry.residue_label_with_chain() if label is None else label).alias(
                "label"
            ),
        )
    )
    rule_lookup = _rule_literals(rules)
    site_rules = F.transform("rules", lambda rule_id: rule_lookup[rule_id])
    is_donor = F.exists(
        site_rules,
        lambda rule: rule["min_angle"].isNotNull()
        & (rule["ligand_donates"] == on_ligand),
    )
    sites = trajectories.store_selection(
        add_hydrogen_rows(sites, trajectories.atoms, is_donor)
    )
    site_positions = collect_hydrogens(trajectories.place(sites))

    rule = F.col("rule")
    lig = F.col("lig")
    prot = F.col("prot")
    hydrogens = F.when(rule["ligand_donates"], lig["hydrogens"]).otherwise(
        prot["hydrogens"]
    )
    meets_min_angle = F.exists(
        hydrogens, lambda hydrogen: angle_at(hydrogen, lig, prot) >= rule["min_angle"]
    )
    return (
        find_close_pairs(
            site_positions,
            max((rule.max_dist for rule in rules), default=0.0),
            ["rules", "label", "hydrogens"],
        )
        .withColumn("number", F.explode(lig["rules"]))
        .filter(F.array_contains(prot["rules"], F.col("number")))
        .withColumn("rule", rule_lookup[F.col("number")])
        .filter(
            (F.col("distance") <= rule["max_dist"])
            & (rule["min_angle"].isNull() | meets_min_angle)
        )
        .select(
            *FRAME,
            "stretch",
            lig["label"].alias("ligand"),
            prot["label"].alias("residue"),
            "rule.interaction",
        )
        .distinct()
        .drop("stretch")
    )


def count_residue_contact_frames(
    trajectories: Trajectories,
    interaction_rules: DataFrame,
    ligand_name: str,
    protein_names: Sequence[str],
) -> DataFrame:
    """Count the valid frames in which each protein residue interacts with the ligand, omitting residues with none."""
    residue_key = F.struct(*LOCAL_RESIDUE_KEYS)
    fingerprint = interaction_fingerprint(
        trajectories, interaction_rules, ligand_name, protein_names, residue_key
    )
    return (
        fingerprint.select(*FRAME, "residue.*")
        .groupBy(*RESIDUE_KEYS)
        .agg(F.count_distinct("frame").alias("n_contact_frames"))
    )


def find_escape_episodes(trajectories: Trajectories, ligand_name: str) -> DataFrame:
    """Find runs of consecutive valid frames without any contact, and flag whether the ligand ``rebinds`` afterwards."""
    complexes = (
        trajectories.atoms.groupBy(*SYSTEM)
        .agg(
            (
                F.bool_or(chemistry.is_ligand(ligand_name))
                & F.bool_or(chemistry.is_protein())
            ).alias("has_both")
        )
        .filter("has_both")
    )
    frames = skew_join(
        trajectories.sound_frames(), complexes, SYSTEM, ["frame"], "left_semi"
    )
    bound_frames = (
        find_ligand_contacts(trajectories, ligand_name).select(*FRAME).distinct()
    )
    unbound_frames = (
        OrderedGroups.by_number(frames, SYSTEM, "frame")
        .numbered()
        .join(bound_frames, FRAME, "left_anti")
    )
    return find_consecutive_runs(
        unbound_frames, SYSTEM, "position", "frame", "time_ps", "group_size"
    ).select(
        *SYSTEM,
        F.col("first.frame").alias("first_frame"),
        F.col("last.frame").alias("last_frame"),
        F.col("length").alias("n_frames"),
        ps_to_ns("first.time_ps").alias("start_ns"),
        (F.col("last.position") < F.col("last.group_size")).alias("rebinds"),
    )


def select_ligand_and_protein(
    atoms: DataFrame,
    ligand_name: str,
    protein_names: Sequence[str] = chemistry.AMINO_ACIDS,
) -> DataFrame:
    """Filter to ligand and protein atoms and add the ``on_ligand`` flag."""
    on_ligand = chemistry.is_ligand(ligand_name)
    return atoms.filter(on_ligand | chemistry.is_protein(protein_names)).withColumn(
        "on_ligand", on_ligand
    )


def with_occupancy(counts: DataFrame, valid_frames: DataFrame) -> DataFrame:
    """Add ``occupancy``: each row's ``n_present`` as a fraction of its system's valid frames."""
    joined = counts.join(valid_frames.groupBy(*SYSTEM).count(), SYSTEM)
    return joined.withColumn("occupancy", F.col("n_present") / F.col("count")).drop(
        "count"
    )


def _frame_window(key_col: str) -> WindowSpec:
    """Return a window partitioned by frame and ``key_col``. The leading hash key resolves most sort comparisons."""
    hash_key = F.shiftleft(F.xxhash64(*FRAME), 24).bitwiseXOR(F.col(key_col))
    return Window.partitionBy(hash_key, *PARTITIONED_FRAME, key_col)


def _rule_literals(rules: list[Row]) -> Column:
    """Return the rules as an array literal, indexed by rule ID."""
    rule_structs = [
        F.struct(
            *map(
                F.lit,
                (
                    rule.interaction,
                    rule.max_dist,
                    rule.min_angle,
                    rule.role_lig == "donor",
                ),
            )
        )
        for rule in rules
    ]
    return F.array(*rule_structs).cast(
        "array<struct<interaction string, max_dist double, min_angle double, ligand_donates boolean>>"
    )

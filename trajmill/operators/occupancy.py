"""Occupancy: the fraction of a system's frames in which an interaction is present.

``cells`` holds the non-zero fingerprint entries, one row per frame, ``ligand``, ``residue`` and ``interaction``.
``frames`` lists every analysed frame, with or without interactions. Both may contain duplicates, and cells from
unlisted frames are ignored. Counts stay integers until the end, so that thresholds and ties are exact.

Frames are aggregated first. The remaining row count per system or target is bounded by the number of residues
times the number of interaction types, so later windows and joins stay small regardless of trajectory length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajmill.functions.bitsets import bit_mask, word_index
from trajmill.functions.chemistry import strip_chain
from trajmill.functions.numeric import ratio_exceeds
from trajmill.keys import SYSTEM
from trajmill.scratch import materialize
from trajmill.skew import skew_join

FEATURE_COLUMNS = ["residue", "interaction"]
TOP_CONTACTS = 10

# Column name for each common interaction type in the wide table.
MATRIX_COLUMNS = {
    "HBAcceptor": "hb_acceptor",
    "HBDonor": "hb_donor",
    "Hydrophobic": "hydrophobic",
    "VdWContact": "vdw_contact",
}

# Chart colour for each common interaction type, and the fallback for all others.
COLOURS = {
    "VdWContact": "#4E79A7",
    "Hydrophobic": "#59A14F",
    "HBAcceptor": "#E15759",
    "HBDonor": "#F28E2B",
}
DEFAULT_COLOUR = "#BAB0AC"


def frame_sets(df: DataFrame, *group_cols: str) -> DataFrame:
    """Encode the frames per system and ``group_cols`` as bitsets, with one row of ``bits`` per 64-frame ``word``."""
    return df.groupBy(*SYSTEM, *group_cols, word_index("frame").alias("word")).agg(
        F.bit_or(bit_mask("frame")).alias("bits")
    )


def filter_to_listed_frames(
    cell_bitsets: DataFrame, frame_bitsets: DataFrame
) -> DataFrame:
    """Intersect the cell bitsets from :func:`frame_sets` with the bitsets of the listed frames."""
    return (
        cell_bitsets.join(
            frame_bitsets.withColumnRenamed("bits", "listed"), [*SYSTEM, "word"]
        )
        .withColumn("bits", F.col("bits").bitwiseAND(F.col("listed")))
        .filter(F.col("bits") != 0)
        .drop("listed")
    )


def bitset_cardinality() -> Column:
    """Return an aggregate expression that counts the frames in a group's :func:`frame_sets` bitsets."""
    return F.sum(F.bit_count("bits"))


def count_frames(frame_bitsets: DataFrame) -> DataFrame:
    """Return ``n_frames`` for each system."""
    return frame_bitsets.groupBy(*SYSTEM).agg(bitset_cardinality().alias("n_frames"))


def compute_occupancies(cells: DataFrame, frames: DataFrame) -> DataFrame:
    """Compute ``n_present``, ``n_frames`` and ``occupancy`` per system, ligand, residue and interaction."""
    group_cols = ["ligand", *FEATURE_COLUMNS]
    frame_bitsets = frame_sets(frames)
    return (
        filter_to_listed_frames(frame_sets(cells, *group_cols), frame_bitsets)
        .groupBy(*SYSTEM, *group_cols)
        .agg(bitset_cardinality().alias("n_present"))
        .join(count_frames(frame_bitsets), SYSTEM)
        .withColumn("occupancy", _frame_fraction("n_present"))
    )


def renumber_residues(occupancies: DataFrame, residue_mapping: DataFrame) -> DataFrame:
    """Apply the residue mapping once, keeping unmapped labels, and sum counts across chains and ligand copies."""
    residue = F.coalesce("structure_label", "topology_label").alias("residue")
    return (
        occupancies.withColumn("topology_label", strip_chain("residue"))
        .join(residue_mapping.hint("merge"), [*SYSTEM, "topology_label"], "left")
        .groupBy(*SYSTEM, residue, "interaction", "n_frames")
        .agg(F.sum("n_present").alias("n_present"))
    )


def build_occupancy_matrix(renumbered: DataFrame) -> DataFrame:
    """Pivot to one row per residue, with a column for each of ``MATRIX_COLUMNS``, ``other_types`` and ``total``."""
    interaction = F.col("interaction")
    conditions = {
        name: interaction == interaction_type
        for interaction_type, name in MATRIX_COLUMNS.items()
    }
    conditions |= {
        "other_types": ~interaction.isin(*MATRIX_COLUMNS),
        "total": F.lit(True),
    }
    occupancy_cols = [
        _frame_fraction(
            F.sum(F.when(condition, F.col("n_present")).otherwise(0))
        ).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        renumbered.groupBy(*SYSTEM, "residue", "n_frames")
        .agg(*occupancy_cols)
        .drop("n_frames")
    )


def get_top_contacts(
    renumbered: DataFrame, threshold: float, n: int = TOP_CONTACTS
) -> DataFrame:
    """Return the interactions of each system's ``n`` most contacted residues whose ``total`` exceeds ``threshold``.

    ``bar_start`` and ``colour`` define each interaction's segment in a stacked bar chart, ordered by name.
    """
    residue_window = Window.partitionBy(*SYSTEM, "residue")
    preceding_window = residue_window.orderBy("interaction").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank_window = Window.partitionBy(*SYSTEM).orderBy(F.desc("n_total"), "residue")
    colours = [
        F.when(F.col("interaction") == interaction_type, hex_code)
        for interaction_type, hex_code in COLOURS.items()
    ]
    return (
        renumbered.repartition(*SYSTEM)
        .withColumns(
            {
                "n_below": F.zeroifnull(F.sum("n_present").over(preceding_window)),
                "n_total": F.sum("n_present").over(residue_window),
            }
        )
        .filter(ratio_exceeds(F.col("n_total"), F.col("n_frames"), threshold))
        .select(
            *SYSTEM,
            *FEATURE_COLUMNS,
            _frame_fraction("n_present").alias("occupancy"),
            _frame_fraction("n_total").alias("total"),
            F.dense_rank().over(rank_window).alias("residue_rank"),
            _frame_fraction("n_below").alias("bar_start"),
            F.coalesce(*colours, F.lit(DEFAULT_COLOUR)).alias("colour"),
        )
        .filter(F.col("residue_rank") <= n)
    )


def compute_consensus(renumbered: DataFrame, threshold: float) -> DataFrame:
    """Compute the fraction of hits above ``threshold`` and the mean occupancy per target, residue and interaction."""
    # Flag one row per hit so that each target's distinct hits can be counted in the same pass.
    is_first_hit_row = (
        F.row_number().over(Window.partitionBy(*SYSTEM).orderBy(*FEATURE_COLUMNS)) == 1
    )
    feature_stats = (
        renumbered.withColumn("stands_for_hit", is_first_hit_row)
        .groupBy("target", *FEATURE_COLUMNS)
        .agg(
            F.sum(F.count_if("stands_for_hit"))
            .over(Window.partitionBy("target"))
            .alias("n_hits"),
            F.count_if(
                ratio_exceeds(F.col("n_present"), F.col("n_frames"), threshold)
            ).alias("n_above"),
            F.sum(_frame_fraction("n_present")).alias("summed"),
        )
    )
    ratio_cols = {
        "hit_share": F.col("n_above") / F.col("n_hits"),
        "mean_occupancy": F.col("summed") / F.col("n_hits"),
    }
    return feature_stats.withColumns(ratio_cols).drop("summed")


def compute_cooccurrence(
    cells: DataFrame, frames: DataFrame, threshold: float
) -> DataFrame:
    """Compute the co-occurrence count and presence correlation for each pair of features above ``threshold``.

    A system has at most (features per frame / ``threshold``) such features, regardless of trajectory length,
    and each bitwise operation compares 64 frames.
    """
    frame_bitsets = frame_sets(frames)
    feature_bitsets = materialize(
        filter_to_listed_frames(frame_sets(cells, *FEATURE_COLUMNS), frame_bitsets)
    )
    frequent_features = (
        feature_bitsets.groupBy(*SYSTEM, *FEATURE_COLUMNS)
        .agg(bitset_cardinality().alias("n_on"))
        .join(count_frames(frame_bitsets), SYSTEM)
        .filter(ratio_exceeds(F.col("n_on"), F.col("n_frames"), threshold))
    )
    frequent_bitsets = skew_join(
        feature_bitsets,
        frequent_features,
        [*SYSTEM, *FEATURE_COLUMNS],
        ["word"],
        "left_semi",
    )

    pair_keys = [
        *SYSTEM,
        *(f"{name}_{side}" for side in "ab" for name in FEATURE_COLUMNS),
    ]
    pair_counts = (
        _build_feature_pairs(frequent_bitsets, [*SYSTEM, "word"], "bits")
        .groupBy(*pair_keys)
        .agg(
            F.sum(F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))).alias(
                "n_both"
            )
        )
    )
    n, n_a, n_b = (
        F.col(name).cast("double") for name in ("n_frames", "n_on_a", "n_on_b")
    )
    correlation = F.try_divide(
        n * F.col("n_both") - n_a * n_b, F.sqrt(n_a * (n - n_a) * n_b * (n - n_b))
    )
    return (
        _build_feature_pairs(frequent_features, [*SYSTEM, "n_frames"], "n_on")
        .join(pair_counts, pair_keys, "left")
        .fillna(0, ["n_both"])
        .select(*pair_keys, "n_both", correlation.alias("correlation"))
    )


def _frame_fraction(count: Column | str) -> Column:
    return F.try_divide(count, "n_frames")


def _build_feature_pairs(
    features: DataFrame, join_keys: list[str], value_col: str
) -> DataFrame:
    left, right = (
        features.select(
            *join_keys,
            *[
                F.col(name).alias(f"{name}_{side}")
                for name in [*FEATURE_COLUMNS, value_col]
            ],
        )
        for side in "ab"
    )
    return left.join(right, join_keys).filter(
        F.array("residue_a", "interaction_a") < F.array("residue_b", "interaction_b")
    )

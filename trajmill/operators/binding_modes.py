"""Binding modes: frames grouped by their ligand contacts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajmill.functions.numeric import utc_date
from trajmill.keys import FRAME, SYSTEM
from trajmill.operators.occupancy import (
    FEATURE_COLUMNS,
    filter_to_listed_frames,
    count_frames,
    frame_sets,
)
from trajmill.operators.ordering import find_consecutive_runs
from trajmill.operators.trajectories import get_frame_headers
from trajmill.skew import skew_join

# HyperLogLog sketches with 2**14 registers take about 8 kB each and have a standard error of 0.8 percent.
SKETCH_BITS = 14


def build_frame_patterns(
    cells: DataFrame, frames: DataFrame, element_col: Column
) -> DataFrame:
    """Return every frame of the systems that have a fingerprint, with its ``pattern`` and the system's ``n_frames``.

    The pattern is the sorted set of ``element_col`` values in the frame's fingerprint cells, or empty if it has none.
    """
    listed_frames = frame_sets(frames)
    fingerprinted_systems = (
        filter_to_listed_frames(frame_sets(cells), listed_frames)
        .select(*SYSTEM)
        .distinct()
    )
    patterns = cells.groupBy(*FRAME).agg(
        F.sort_array(F.collect_set(element_col)).alias("pattern")
    )
    all_frames = get_frame_headers(frames).join(patterns, FRAME, "left")
    all_frames = all_frames.withColumn("pattern", F.coalesce("pattern", F.array()))
    return skew_join(
        all_frames,
        count_frames(listed_frames).join(fingerprinted_systems, SYSTEM),
        SYSTEM,
        ["frame"],
    )


def compute_mode_energies(
    cells: DataFrame, frames: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute the frame count, frame share and mean binding energy per system and set of contacted residues."""
    return (
        build_frame_patterns(cells, frames, F.col("residue"))
        .join(totals, FRAME, "left")
        .groupBy(*SYSTEM, F.array_join("pattern", ",").alias("binding_mode"))
        .agg(
            F.count("*").alias("n_frames"),
            (F.count("*") / F.max("n_frames")).alias("frame_share"),
            F.min("frame").alias("first_frame"),
            F.count("delta").alias("n_scored"),
            F.avg("delta").alias("mean_energy"),
        )
    )


def compute_residence_times(cells: DataFrame, frames: DataFrame) -> DataFrame:
    """Count ligand contact events per residue and compute their mean and maximum duration in consecutive frames."""
    contacts = (
        cells.select(*FRAME, "residue")
        .distinct()
        .join(get_frame_headers(frames), FRAME)
    )
    return (
        find_consecutive_runs(contacts, [*SYSTEM, "residue"], "frame")
        .groupBy(*SYSTEM, "residue")
        .agg(
            F.count("*").alias("n_visits"),
            F.avg("length").alias("mean_frames"),
            F.max("length").alias("max_frames"),
        )
    )


def estimate_daily_pattern_counts(cells: DataFrame, frames: DataFrame) -> DataFrame:
    """Estimate daily and cumulative counts of distinct interaction patterns per target and UTC day.

    Each day is aggregated into a HyperLogLog sketch, and the cumulative count merges in those of earlier days.
    """
    patterns = cells.groupBy(*FRAME).agg(
        F.xxhash64(F.sort_array(F.collect_set(F.xxhash64(*FEATURE_COLUMNS)))).alias(
            "pattern"
        )
    )
    daily_sketches = (
        patterns.join(get_frame_headers(frames, "written_at"), FRAME)
        .groupBy("target", utc_date("written_at").alias("run_date"))
        .agg(
            F.count("*").alias("n_frames"),
            F.hll_sketch_agg("pattern", SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_window = Window.partitionBy("target").orderBy("run_date")
    estimates = {
        "n_patterns": F.hll_sketch_estimate("sketch"),
        "n_patterns_so_far": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(cumulative_window)
        ),
    }
    return daily_sketches.withColumns(estimates).drop("sketch")

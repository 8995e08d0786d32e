"""Bootstrap confidence intervals for each system's mean binding energy.

Each replicate samples exactly n of a system's n values, with replacement. The series is split into blocks, a seeded
multinomial allocates the n draws across them, and each block is resampled independently. Seeds derive from the keys
and values are sorted by frame, so the result does not depend on row order, partitioning or task retries.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.keys import SYSTEM
from trajmill.operators.binding_energy import compute_mean_energies
from trajmill.operators.ordering import OrderedGroups
from trajmill.scratch import materialize
from trajmill.skew import spread

REPLICATES = 1000
BLOCK_FRAMES = 2048
CONFIDENCE_LEVELS = {"ci_low": 0.025, "ci_high": 0.975}


def compute_bootstrap_intervals(totals: DataFrame) -> DataFrame:
    """Compute the mean, bootstrap standard error and 95% confidence interval per system with two or more frames."""
    totals = materialize(totals)
    numbered = (
        OrderedGroups.by_number(totals, SYSTEM, "frame")
        .numbered()
        .where(F.col("group_size") > 1)
    )
    blocks = (
        numbered.withColumn("block", F.floor((F.col("position") - 1) / BLOCK_FRAMES))
        .transform(spread, *SYSTEM, "block")
        .groupBy(*SYSTEM, "block", "group_size")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "delta")))["delta"].alias(
                "deltas"
            )
        )
    )
    mean_contributions = F.pandas_udf(_resample_blocks, "array<double>")(
        "deltas", "block", "group_size", F.xxhash64(*SYSTEM)
    )
    ci_bounds = [
        F.expr(f"percentile_disc({level}) WITHIN GROUP (ORDER BY mean)").alias(name)
        for name, level in CONFIDENCE_LEVELS.items()
    ]
    intervals = (
        blocks.select(
            *SYSTEM, F.posexplode(mean_contributions).alias("replicate", "share")
        )
        .groupBy(*SYSTEM, "replicate")
        .agg(F.sum("share").alias("mean"))
        .groupBy(*SYSTEM)
        .agg(F.stddev_samp("mean").alias("boot_error"), *ci_bounds)
    )
    return compute_mean_energies(totals).drop("std_error").join(intervals, SYSTEM)


def sample_block_draw_counts(block: int, n_values: int, seed: int) -> np.ndarray:
    """Sample how many of each replicate's ``n_values`` draws are allocated to a block.

    Draws are split binomially down a binary tree of blocks. Each node has its own seed, so blocks compute the same
    splits at shared ancestors without coordination, and their counts sum to exactly ``n_values``.
    """
    draw_counts = np.full(REPLICATES, n_values)
    start = 0
    end = -(-n_values // BLOCK_FRAMES)
    while end - start > 1:
        mid = (start + end) // 2
        left_prob = (
            (mid - start)
            * BLOCK_FRAMES
            / (min(end * BLOCK_FRAMES, n_values) - start * BLOCK_FRAMES)
        )
        left_counts = np.random.default_rng([seed, start, end]).binomial(
            draw_counts, left_prob
        )
        draw_counts, start, end = (
            (left_counts, start, mid)
            if block < mid
            else (draw_counts - left_counts, mid, end)
        )
    return draw_counts


def _resample_blocks(
    deltas: pd.Series, blocks: pd.Series, sizes: pd.Series, seeds: pd.Series
) -> pd.Series:
    def compute_mean_contributions(
        values: np.ndarray, block: int, n_values: int, seed: int
    ) -> np.ndarray:
        draw_counts = sample_block_draw_counts(block, n_values, abs(seed))
        samples = np.random.default_rng([abs(seed), block, block + 1]).choice(
            values, draw_counts.sum()
        )
        return (
            np.bincount(
                np.repeat(np.arange(REPLICATES), draw_counts), samples, REPLICATES
            )
            / n_values
        )

    return pd.Series(map(compute_mean_contributions, deltas, blocks, sizes, seeds))

"""Running binding energy per system, computed from solver rows that arrive incrementally and may be corrected."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajmill.keys import FRAME, SYSTEM
from trajmill.operators.binding_energy import frame_totals, is_delta_term
from trajmill.sinks.change_tables import UpsertTable
from trajmill.streaming.live_table import LiveTable
from trajmill.streaming.state import with_held_rows

BLOCK_FRAMES = 512

BLOCK_KEYS = [*SYSTEM, "block"]
BLOCK_SCHEMA = (
    "target string, hit string, block bigint, terms array<string>, n_frames bigint, n_full bigint, "
    "mean double, variance double"
)
SCHEMA = "target string, hit string, n_complete bigint, n_open bigint, mean_energy double, std_error double"


def build_running_energy_table(
    energy_terms: DataFrame, folder: str, n_buckets: int
) -> LiveTable:
    """Build a live table of complete and open frame counts, mean energy and standard error per system.

    The mean and standard error use complete frames only. State stores the latest values per block of frames.
    Updated blocks are re-aggregated in full, so a correction never requires retracting a value from a sum.
    Block summaries are then rolled up per system.
    """
    spark = energy_terms.sparkSession
    block_table = UpsertTable(
        spark, f"{folder}/blocks", BLOCK_SCHEMA, BLOCK_KEYS, n_buckets=n_buckets
    )
    system_table = UpsertTable(
        spark, f"{folder}/systems", SCHEMA, SYSTEM, n_buckets=n_buckets
    )

    # Blank the component and term of unusable rows instead of dropping them, so their frames can count as open.
    rows = energy_terms.select(
        *FRAME,
        F.floor(F.col("frame") / BLOCK_FRAMES).alias("block"),
        *[
            F.when(is_delta_term(), F.col(name)).otherwise("").alias(name)
            for name in ("component", "term")
        ],
        "energy",
        F.unix_micros("computed_at").alias("computed_at"),
    )
    latest_rows = with_held_rows(
        rows,
        BLOCK_KEYS,
        _keep_latest_values,
        release=lambda state_rows: (state_rows, state_rows),
    )
    return LiveTable.from_partials(
        latest_rows,
        folder,
        block_table,
        _merge_block_summaries,
        system_table,
        prepare=_summarize_blocks,
    )


def _keep_latest_values(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values("computed_at").drop_duplicates(
        ["frame", "component", "term"], keep="last"
    )


def _summarize_blocks(rows: DataFrame) -> DataFrame:
    """Return each block's ``terms`` and the moments of its *full* frames (those that have all of these terms)."""
    block_coverage = rows.groupBy(*BLOCK_KEYS).agg(
        F.collect_set(F.when(is_delta_term(), F.col("term"))).alias("terms"),
        F.size(F.collect_set("frame")).alias("n_frames"),
    )
    moments = (
        frame_totals(rows, BLOCK_KEYS)
        .groupBy(*BLOCK_KEYS)
        .agg(
            F.count("*").alias("n_full"),
            F.avg("delta").alias("mean"),
            F.var_pop("delta").alias("variance"),
        )
    )
    return block_coverage.join(moments, BLOCK_KEYS, "left")


def _merge_block_summaries(blocks: DataFrame) -> DataFrame:
    """Roll up blocks per system. Full frames count as complete only if their block has all of the system's terms."""
    system_window = Window.partitionBy(*SYSTEM)
    all_terms = F.array_distinct(
        F.flatten(F.collect_set(F.sort_array("terms")).over(system_window))
    )
    n = F.col("n")
    n_complete = F.zeroifnull(F.sum("n"))
    sum_of_squares = F.sum(
        n * (F.col("variance") + (F.col("mean") - F.col("overall_mean")) ** 2)
    )
    return (
        blocks.withColumn(
            "n", F.when(F.size("terms") == F.size(all_terms), F.col("n_full"))
        )
        .withColumn(
            "overall_mean",
            F.sum(n * F.col("mean")).over(system_window) / F.sum(n).over(system_window),
        )
        .groupBy(*SYSTEM)
        .agg(
            n_complete.alias("n_complete"),
            (F.sum("n_frames") - n_complete).alias("n_open"),
            F.max("overall_mean").alias("mean_energy"),
            F.sqrt(
                F.try_divide(F.try_divide(sum_of_squares, n_complete - 1), n_complete)
            ).alias("std_error"),
        )
    )

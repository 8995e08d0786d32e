"""Analyses of stored series files: hydrogen-bond counts, RMSF profiles and PCA projections.

Inputs are data points in the schema produced by :mod:`trajmill.sources.xvg`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.keys import SYSTEM
from trajmill.layout import PROJECTION_FILES, RMSF_FILES
from trajmill.operators.ordering import (
    OrderedGroups,
    find_consecutive_runs,
    exact_median,
)
from trajmill.scratch import materialize
from trajmill.skew import skew_join

# Tolerance in ns that keeps both bounds of a rolling window inclusive despite rounding errors.
TIME_TOLERANCE = 1e-9

MAX_RESIDUE_NUMBER = 1e9


def summarize_counts(points: DataFrame) -> DataFrame:
    """Summarize each system's finite hydrogen-bond counts, including the longest consecutive run without a bond."""
    points = materialize(points)
    is_bonded = F.col("y") > 0
    summary = points.groupBy(*SYSTEM).agg(
        F.count("*").alias("n_points"),
        (F.max("x") - F.min("x")).alias("span_ns"),
        F.avg("y").alias("mean_hbonds"),
        F.max("y").alias("max_hbonds"),
        F.stddev_samp("y").alias("std_hbonds"),
        (F.count_if(is_bonded) / F.count("*")).alias("bonded_share"),
    )
    unbonded = (
        OrderedGroups.by_number(points, SYSTEM, "line_no").numbered().filter(~is_bonded)
    )
    longest_breaks = (
        find_consecutive_runs(unbonded, SYSTEM, "position")
        .groupBy(*SYSTEM)
        .agg(F.max("length").alias("longest_break"))
    )
    return (
        summary.join(exact_median(points, SYSTEM, "y", "median_hbonds"), SYSTEM)
        .join(longest_breaks, SYSTEM, "left")
        .fillna(0, ["longest_break"])
        .select(
            *SYSTEM,
            "n_points",
            "span_ns",
            "mean_hbonds",
            "median_hbonds",
            "max_hbonds",
            "std_hbonds",
            "bonded_share",
            "longest_break",
        )
    )


def compute_rolling_stats(points: DataFrame, width: float = 1.0) -> DataFrame:
    """Add the rolling count, mean, min and max of ``y`` over a centred window of ``width`` in ``x``.

    The axis is binned into cells of half that width, and each point is replicated to both adjacent cells, so
    each cell is an independent window partition. A point's window then covers the end of the previous cell
    (``behind``) plus its own cell and the start of the next (``ahead``). Both parts are expanding window
    frames, which Spark evaluates in linear time; a sliding frame would be re-aggregated for every row.
    """
    half_width = width / 2 + TIME_TOLERANCE
    replicated = (
        points.withColumn("home", F.rint(F.col("x") / half_width))
        .withColumn(
            "cell",
            F.explode(
                F.array_distinct(
                    F.array(*[F.col("home") + offset for offset in (-1, 0, 1)])
                )
            ),
        )
        .withColumn("behind", F.when(F.col("home") < F.col("cell"), F.col("y")))
        .withColumn("ahead", F.when(F.col("home") >= F.col("cell"), F.col("y")))
    )
    partial_aggregates = {
        f"{statistic}_{part}": F.expr(
            f"{statistic}({part}) OVER (PARTITION BY target, hit, cell ORDER BY x {direction}"
            f" RANGE BETWEEN UNBOUNDED PRECEDING AND {half_width!r}D FOLLOWING)"
        )
        for part, direction in [("ahead", "ASC"), ("behind", "DESC")]
        for statistic in ("count", "sum", "min", "max")
    }
    n_window = F.col("count_ahead") + F.col("count_behind")
    return (
        replicated.withColumns(partial_aggregates)
        .filter(F.col("home") == F.col("cell"))
        .select(
            *points.columns,
            n_window.alias("n_window"),
            ((F.col("sum_ahead") + F.zeroifnull("sum_behind")) / n_window).alias(
                "smooth_mean"
            ),
            F.least("min_ahead", "min_behind").alias("smooth_min"),
            F.greatest("max_ahead", "max_behind").alias("smooth_max"),
        )
    )


def extract_rmsf_profiles(points: DataFrame) -> DataFrame:
    """Map the points of the RMSF files to the columns ``selection``, ``residue_no`` and ``rmsf``."""
    selection = F.coalesce(
        *[
            F.when(F.col("file_name") == file_name, name)
            for name, file_name in RMSF_FILES.items()
        ]
    )
    return points.select(
        *SYSTEM,
        selection.alias("selection"),
        "line_no",
        F.col("x").alias("residue_no"),
        F.col("y").alias("rmsf"),
    )


def compute_rmsf_shift(
    points: DataFrame, hit_prefix: str, apo_prefix: str = "Apo"
) -> DataFrame:
    """Compute each hit's per-residue RMSF difference from the mean of the target's apo (ligand-free) runs."""
    residue_keys = ["target", "residue_no"]
    is_residue_number = (F.col("x") == F.rint("x")) & (F.abs("x") < MAX_RESIDUE_NUMBER)
    residue_rmsf = (
        points.filter(is_residue_number)
        .groupBy(*SYSTEM, F.col("x").try_cast("int").alias("residue_no"))
        .agg(F.avg("y").alias("rmsf"))
    )
    baselines = (
        residue_rmsf.filter(F.col("hit").startswith(apo_prefix))
        .groupBy(*residue_keys)
        .agg(F.avg("rmsf").alias("baseline"), F.count("*").alias("n_baseline"))
    )
    shift = (F.col("rmsf") - F.col("baseline")).alias("rmsf_shift")
    return (
        skew_join(
            residue_rmsf.filter(F.col("hit").startswith(hit_prefix)),
            baselines,
            residue_keys,
            ["hit"],
            "left",
        )
        .fillna(0, ["n_baseline"])
        .select(*residue_rmsf.columns, "baseline", "n_baseline", shift)
    )


def combine_projections(points: DataFrame) -> DataFrame:
    """Align the two projection series on ``time_ps``, keeping a file's last line for duplicate times."""
    latest_values = [
        F.max_by("y", F.when(F.col("file_name") == file_name, F.col("line_no"))).alias(
            axis
        )
        for axis, file_name in PROJECTION_FILES.items()
    ]
    projections = points.groupBy(*SYSTEM, F.col("x").alias("time_ps")).agg(
        *latest_values
    )
    return projections.filter(F.isnotnull("pc1") & F.isnotnull("pc2"))


def compute_cosine_content(points: DataFrame) -> DataFrame:
    """Compute the cosine content of each system's centred ``pc1`` (half a period) and ``pc2`` (a full period).

    Random diffusion produces exactly these cosines, so a value near 1 means the run was too short for its principal
    components, and thus its landscape, to be meaningful (Hess, Phys. Rev. E 65, 2002). Null if the variance is zero.
    """
    numbered = (
        OrderedGroups.by_value(points, SYSTEM, "time_ps")
        .numbered()
        .filter(F.col("group_size") > 2)
    )

    def cosine_content(axis: str, half_periods: int) -> Column:
        cosine = F.cos(
            half_periods * math.pi * (F.col("position") - 0.5) / F.col("group_size")
        )
        return F.try_divide(2 * F.covar_pop(axis, cosine) ** 2, F.var_pop(axis)).alias(
            f"cosine_{axis}"
        )

    return numbered.groupBy(*SYSTEM).agg(
        F.count("*").alias("n_points"),
        cosine_content("pc1", 1),
        cosine_content("pc2", 2),
    )

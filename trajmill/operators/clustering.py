"""Conformational states: k-means on each system's (``pc1``, ``pc2``) points, for all systems at once.

Several runs are fitted together, each with its own k-means++ initialization, and the lowest-cost run is selected.
Initialization, every Lloyd iteration and run selection all use the full set of points.

A system's points are hash-partitioned into blocks. Each iteration summarizes every block against the runs' current
centroids, then merges the summaries to update the runs. A single-block system runs all its iterations in one task.
"""

import logging
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.keys import SYSTEM
from trajmill.operators.landscape import AXES
from trajmill.scratch import materialize
from trajmill.skew import skew_join, spread

log = logging.getLogger(__name__)

N_CLUSTERS = 4
N_RUNS = 12
BLOCK_POINTS = 65_536
MAX_ITERATIONS = 300

# A run has converged when at most this fraction of the points would change cluster in the next iteration.
CONVERGENCE_TOLERANCE = 0.002

# 2D points are stored as complex numbers and divided by this factor so that distances cannot overflow.
_SCALE = 4

# Run state: ``centres`` (NaN until initialized) and ``sizes`` are the means and point counts of the clusters
# assigned using the previous centroids, ``before``.
_RUN_DTYPE = np.dtype(
    [
        ("centres", "c16", N_CLUSTERS),
        ("before", "c16", N_CLUSTERS),
        ("sizes", "i8", N_CLUSTERS),
        ("cost", "f8"),
    ]
)
# Summary per block and run: cluster means and sizes under ``centres``, the number of points reassigned since
# ``before`` (``moved``), the log cost, and one point sampled with weight equal to its squared distance (``drawn``).
# ``ticket`` is that point's Gumbel-max key, used to choose among the samples from different blocks.
_SUMMARY_DTYPE = np.dtype(
    [
        ("means", "c16", N_CLUSTERS),
        ("sizes", "i8", N_CLUSTERS),
        ("moved", "i8"),
        ("cost", "f8"),
    ]
    + [("drawn", "c16"), ("ticket", "f8")]
)


def cluster_points(points: DataFrame) -> DataFrame:
    """Return each point's ``cluster_no``, numbered largest cluster first, and that cluster's centroid.

    Systems with fewer distinct points than clusters are dropped. ``points`` is read twice.
    """
    block_counts = points.groupBy(*SYSTEM).agg(
        F.ceil(F.count("*") / BLOCK_POINTS).alias("n_blocks")
    )
    sorted_points = F.sort_array(F.collect_list(F.struct("time_ps", *AXES)))
    blocks = materialize(
        skew_join(points, block_counts, SYSTEM, ["time_ps"])
        .withColumn("block", F.pmod(F.xxhash64("time_ps"), "n_blocks"))
        .transform(spread, *SYSTEM, "block")
        .groupBy(*SYSTEM, "block", "n_blocks")
        .agg(*[sorted_points[name].alias(name) for name in ("time_ps", *AXES)])
    )
    single_block_runs = F.pandas_udf(_fit_blocks, "binary")(*AXES).alias("runs")
    model_dfs = [
        blocks.where(F.col("n_blocks") == 1).select(*SYSTEM, single_block_runs)
    ]
    model_dfs += _fit_distributed(blocks.where(F.col("n_blocks") > 1))
    models = materialize(reduce(DataFrame.union, model_dfs)).where(F.isnotnull("runs"))

    label_udf = F.pandas_udf(
        _label_blocks,
        "cluster_no array<int>, centre_pc1 array<double>, centre_pc2 array<double>",
    )
    labelled = skew_join(blocks, models, SYSTEM, ["block"]).withColumn(
        "labels", label_udf(*AXES, "runs")
    )
    assignments = F.arrays_zip("time_ps", "cluster_no", "centre_pc1", "centre_pc2")
    return labelled.select("*", "labels.*").select(*SYSTEM, F.inline(assignments))


def _fit_distributed(blocks: DataFrame) -> list[DataFrame]:
    """Fit the ``runs`` of multi-block systems, using one join and one aggregation per iteration."""
    summarize_udf = F.pandas_udf(_summarize_blocks, "binary")
    update_udf = F.pandas_udf(_update_system_models, "runs binary, is_done boolean")
    models = blocks.where(F.col("block") == 0).select(
        *SYSTEM, F.lit(_start().tobytes()).alias("runs")
    )
    finished_dfs = []
    for iteration in range(MAX_ITERATIONS):
        if models.isEmpty():
            return finished_dfs
        summaries = skew_join(blocks, models, SYSTEM, ["block"]).withColumn(
            "summary",
            F.struct(
                "block",
                summarize_udf(*AXES, "runs", "block", F.lit(iteration)).alias("data"),
            ),
        )
        sorted_summaries = F.sort_array(F.collect_list("summary"))["data"]
        summaries = summaries.groupBy(*SYSTEM, "runs").agg(
            sorted_summaries.alias("summaries")
        )
        models = materialize(
            summaries.select(*SYSTEM, update_udf("runs", "summaries").alias("next"))
        )
        finished_dfs.append(models.where("next.is_done").select(*SYSTEM, "next.runs"))
        models = models.where("NOT next.is_done").select(*SYSTEM, "next.runs")
    log.warning(
        "The clusters of %d systems have not settled after %d passes.",
        models.count(),
        MAX_ITERATIONS,
    )
    return [*finished_dfs, models]


def _start() -> np.ndarray:
    runs = np.zeros(N_RUNS, _RUN_DTYPE)
    runs["centres"] = runs["before"] = np.nan
    return runs


def _distances_to_centres(places: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return distances indexed by run (if several), centroid and point. Uninitialized centroids give infinity."""
    return np.nan_to_num(np.abs(centroids[..., None] - places), copy=False, nan=np.inf)


def _compute_block_summary(
    places: np.ndarray, runs: np.ndarray, block: int, number: int
) -> np.ndarray:
    distances = _distances_to_centres(places, runs["centres"])
    labels = distances.argmin(axis=1)
    membership = labels[:, None] == np.arange(N_CLUSTERS)[:, None]
    with np.errstate(divide="ignore"):
        log_costs = 2 * np.log(np.nan_to_num(distances.min(axis=1), posinf=1.0))
    gumbel_keys = log_costs + np.random.default_rng([block, number]).gumbel(
        size=log_costs.shape
    )

    summary = np.zeros(N_RUNS, _SUMMARY_DTYPE)
    summary["sizes"] = membership.sum(axis=2)
    summary["means"] = (
        membership / np.maximum(summary["sizes"], 1)[..., None]
    ) @ places
    summary["moved"] = (
        labels != _distances_to_centres(places, runs["before"]).argmin(axis=1)
    ).sum(axis=1)
    summary["cost"] = np.logaddexp.reduce(log_costs, axis=1)
    summary["drawn"], summary["ticket"] = places[
        gumbel_keys.argmax(axis=1)
    ], gumbel_keys.max(axis=1)
    return summary


def _update_runs(
    runs: np.ndarray, summaries: np.ndarray
) -> tuple[np.ndarray | None, bool]:
    """Return the runs after one iteration (None if there are too few distinct points) and whether fitting is done.

    An empty cluster's centroid is set to the sampled point, which is also how centroids are initialized.
    """
    runs, is_done = runs.copy(), True
    for run, block_summaries in zip(runs, summaries.T):
        sizes = block_summaries["sizes"].sum(axis=0)
        run["cost"] = np.logaddexp.reduce(block_summaries["cost"])
        if not sizes.all():
            if block_summaries["ticket"].max() == -np.inf:
                return None, True
            run["centres"][sizes.argmin()] = block_summaries["drawn"][
                block_summaries["ticket"].argmax()
            ]
            run["sizes"], run["cost"], is_done = 0, np.inf, False
        elif (
            not run["sizes"].all()
            or block_summaries["moved"].sum() > CONVERGENCE_TOLERANCE * sizes.sum()
        ):
            run["before"], run["sizes"], is_done = run["centres"], sizes, False
            run["centres"] = (
                block_summaries["means"] * (block_summaries["sizes"] / sizes)
            ).sum(axis=0)
    return runs, is_done


def _to_complex_points(pc1: pd.Series, pc2: pd.Series) -> list[np.ndarray]:
    return [x / _SCALE + 1j * (y / _SCALE) for x, y in zip(pc1, pc2)]


def _fit_blocks(pc1: pd.Series, pc2: pd.Series) -> pd.Series:
    def fit_block(places: np.ndarray) -> bytes | None:
        runs = _start()
        for iteration in range(MAX_ITERATIONS):
            runs, is_done = _update_runs(
                runs, _compute_block_summary(places, runs, 0, iteration)[None]
            )
            if is_done:
                break
        return None if runs is None else runs.tobytes()

    return pd.Series(map(fit_block, _to_complex_points(pc1, pc2)), dtype=object)


def _summarize_blocks(
    pc1: pd.Series,
    pc2: pd.Series,
    runs: pd.Series,
    blocks: pd.Series,
    numbers: pd.Series,
) -> pd.Series:
    runs = [np.frombuffer(model_bytes, _RUN_DTYPE) for model_bytes in runs]
    return pd.Series(
        [
            summary.tobytes()
            for summary in map(
                _compute_block_summary,
                _to_complex_points(pc1, pc2),
                runs,
                blocks,
                numbers,
            )
        ]
    )


def _update_system_models(models: pd.Series, summaries: pd.Series) -> pd.DataFrame:
    def update_model(
        model_bytes: bytes, block_summaries: np.ndarray
    ) -> tuple[bytes | None, bool]:
        runs, is_done = _update_runs(
            np.frombuffer(model_bytes, _RUN_DTYPE),
            np.frombuffer(b"".join(block_summaries), _SUMMARY_DTYPE).reshape(
                -1, N_RUNS
            ),
        )
        return None if runs is None else runs.tobytes(), is_done

    return pd.DataFrame(
        map(update_model, models, summaries), columns=["runs", "is_done"]
    )


def _label_blocks(pc1: pd.Series, pc2: pd.Series, models: pd.Series) -> pd.DataFrame:
    def label_block(places: np.ndarray, model_bytes: bytes) -> tuple[np.ndarray, ...]:
        runs = np.frombuffer(model_bytes, _RUN_DTYPE)
        best_run = runs[runs["cost"].argmin()]
        labels = _distances_to_centres(places, best_run["before"]).argmin(axis=0)
        centroids = best_run["centres"]
        cluster_ranks = np.lexsort(
            [centroids.imag, centroids.real, -best_run["sizes"]]
        ).argsort()
        return (
            cluster_ranks[labels].astype(np.int32),
            _SCALE * centroids.real[labels],
            _SCALE * centroids.imag[labels],
        )

    return pd.DataFrame(
        map(label_block, _to_complex_points(pc1, pc2), models),
        columns=["cluster_no", "centre_pc1", "centre_pc2"],
    )

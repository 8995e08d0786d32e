"""Per-target ridge regression that predicts a frame's binding energy from its interactions.

Frames are aggregated into the normal equations, whose size depends on the target's residues and interaction
types rather than its number of frames. The feature count selects the solver: small models are solved in a
single task, and large ones remain a DataFrame that is joined in each conjugate gradient iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajmill.keys import FRAME, SYSTEM
from trajmill.operators.binding_modes import build_frame_patterns
from trajmill.operators.occupancy import FEATURE_COLUMNS
from trajmill.operators.ordering import OrderedGroups
from trajmill.scratch import materialize
from trajmill.skew import skew_join

RIDGE_PENALTY = 1.0

# The last 1 / TEST_SPLIT_DIVISOR of each system's scored frames is held out for testing.
TEST_SPLIT_DIVISOR = 5

# Targets with at most this many features (about a million matrix entries) are solved in a single task.
DENSE_FEATURES = 1024
MAX_ITERATIONS = 1000
TOLERANCE = 1e-11

_TERM_COLUMNS = ["is_intercept", *FEATURE_COLUMNS]
_WEIGHTS_SCHEMA = "target string, is_intercept boolean, residue string, interaction string, weight double"


def build_labelled_frames(
    cells: DataFrame, frames: DataFrame, energy_totals: DataFrame
) -> DataFrame:
    """Return each frame with its feature ``pattern``, ``actual`` energy and ``split``.

    The latest frames form the test set, because neighbouring frames are too correlated for a random split.
    """
    frame_energies = materialize(
        build_frame_patterns(cells, frames, F.struct(*FEATURE_COLUMNS))
        .join(energy_totals.withColumnRenamed("delta", "actual"), FRAME, "left")
        .drop("n_frames")
    )
    is_scored = F.isnotnull("actual").cast("int")
    ranked = OrderedGroups.by_number(frame_energies, SYSTEM, "frame").with_sums(
        {"nth": is_scored}, overall={"n": is_scored}
    )
    split = (
        F.when(F.isnull("actual"), "unscored")
        .when(
            F.col("nth") > F.col("n") - F.floor(F.col("n") / TEST_SPLIT_DIVISOR), "test"
        )
        .otherwise("train")
    )
    return ranked.select(*FRAME, split.alias("split"), "actual", "pattern")


def fit(labelled_frames: DataFrame) -> DataFrame:
    """Fit a ``weight`` per target and feature. The unpenalised intercept is the row flagged ``is_intercept``."""
    patterns = (
        labelled_frames.where(F.col("split") == "train")
        .groupBy("target", "pattern")
        .agg(F.count("*").alias("n"), F.sum("actual").alias("energy"))
        .withColumn("terms", _features_with_intercept())
    )
    on_diagonal = F.col("a") == F.col("b")
    penalty = F.when(on_diagonal & ~F.col("a.is_intercept"), RIDGE_PENALTY).otherwise(
        0.0
    )
    equations = materialize(
        patterns.withColumn("a", F.explode("terms"))
        .withColumn("b", F.explode("terms"))
        .groupBy("target", "a", "b")
        .agg((F.sum("n") + penalty).alias("entry"), F.sum("energy").alias("energy"))
    )
    term_counts = equations.where(on_diagonal).groupBy("target").count()
    large_targets = [
        row.target
        for row in term_counts.where(F.col("count") > DENSE_FEATURES).collect()
    ]
    is_large = F.col("target").isin(large_targets)
    term_cols = [
        F.col(side)[name].alias(f"{name}_{side}")
        for side in "ab"
        for name in _TERM_COLUMNS
    ]
    small_equations = equations.where(~is_large).select(
        "target", *term_cols, "entry", "energy"
    )
    weights = small_equations.groupBy("target").applyInPandas(
        _solve_local, _WEIGHTS_SCHEMA
    )
    return (
        weights.unionByName(_solve_distributed(equations.where(is_large)))
        if large_targets
        else weights
    )


def predict(labelled_frames: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each frame's ``predicted`` energy; null for a target without a model."""
    terms = labelled_frames.select(
        *FRAME, "split", "actual", F.inline(_features_with_intercept())
    )
    return (
        skew_join(terms, weights, ["target", *_TERM_COLUMNS], ["hit", "frame"], "left")
        .groupBy(*FRAME, "split", "actual")
        .agg(F.sum("weight").alias("predicted"))
    )


def compute_test_errors(predictions: DataFrame) -> DataFrame:
    """Return the number of test frames and the test RMSE for each target."""
    error = F.when(F.col("split") == "test", F.col("predicted") - F.col("actual"))
    return predictions.groupBy("target").agg(
        F.count(error).alias("n_test"), F.sqrt(F.avg(error**2)).alias("test_rmse")
    )


def _features_with_intercept() -> Column:
    """Return the frame's feature array with a constant intercept term appended."""

    def build_term(*values: Column | str | bool) -> Column:
        return F.struct(
            *[F.lit(value).alias(name) for name, value in zip(_TERM_COLUMNS, values)]
        )

    features = F.transform(
        "pattern",
        lambda feature: build_term(False, feature["residue"], feature["interaction"]),
    )
    return F.array_append(features, build_term(True, "", ""))


def _solve_local(equations: pd.DataFrame) -> pd.DataFrame:
    term_indexes = [
        pd.MultiIndex.from_frame(
            equations[[f"{name}_{side}" for name in _TERM_COLUMNS]], names=_TERM_COLUMNS
        )
        for side in "ab"
    ]
    terms = term_indexes[0].unique().sort_values()
    row_idx, col_idx = map(terms.get_indexer, term_indexes)
    matrix = np.zeros((len(terms), len(terms)))
    matrix[row_idx, col_idx] = equations["entry"]
    weights = np.linalg.solve(
        matrix,
        np.bincount(row_idx, equations["energy"].to_numpy() * (row_idx == col_idx)),
    )
    return terms.to_frame(index=False).assign(
        target=equations["target"].iloc[0], weight=weights
    )


def _solve_distributed(equations: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients. Windows only run over vectors, with one row per term."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned = residual / F.col("diagonal")

    def sum_per_target(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("target"))

    state = equations.where(F.col("a") == F.col("b")).selectExpr(
        "target", "a", "entry diagonal", "energy residual"
    )
    state = state.withColumns(
        {
            "weight": F.lit(0.0),
            "direction": preconditioned,
            "error": sum_per_target(residual * preconditioned),
        }
    )
    state = state.withColumn("goal", F.col("error") * TOLERANCE**2)
    for _ in range(MAX_ITERATIONS):
        state = materialize(state)
        unconverged = state.where(F.col("error") > F.col("goal")).select(
            "target", F.col("a").alias("b"), direction
        )
        if unconverged.isEmpty():
            return state.select("target", "a.*", "weight")
        matrix_rows = equations.join(unconverged, ["target", "b"]).groupBy(
            "target", "a"
        )
        state = (
            state.join(
                matrix_rows.agg(F.sum(F.col("entry") * direction).alias("image")),
                ["target", "a"],
                "left",
            )
            .withColumn(
                "step",
                F.zeroifnull(F.try_divide("error", sum_per_target(direction * matvec))),
            )
            .withColumn("weight", F.col("weight") + F.col("step") * direction)
            .withColumn("residual", residual - F.col("step") * F.zeroifnull(matvec))
            .withColumn(
                "direction",
                preconditioned
                + F.zeroifnull(
                    F.try_divide(sum_per_target(residual * preconditioned), "error")
                )
                * direction,
            )
            .withColumn("error", sum_per_target(residual * preconditioned))
            .drop("image", "step")
        )
    raise ArithmeticError("The energy model did not converge.")

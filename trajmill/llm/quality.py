"""A quality classifier trained on pairwise preferences, using a Bradley-Terry model over text features.

A text's strength is a weighted sum of its features, and the log-odds that one text is preferred to another
equal their difference in strength. The weights minimize the logistic loss on the feature differences of
preference pairs. The corpus is then thresholded at a quantile of the strength distribution.
"""

import math

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.llm.batches import select_id_and_text, map_texts
from trajmill.llm.logistic import fit_logistic_regression, sigmoid
from trajmill.llm.text_features import N_FEATURES, text_features
from trajmill.scratch import materialize

ACCEPT_THRESHOLD = 0.7
PAIRING_ROUNDS = 8
RIDGE_PENALTY = 1e-4
# Strengths are quantized to integer bins in a fixed range, so a histogram of bounded size gives exact quantiles.
BINS_PER_UNIT = 128
MAX_BIN = 64 * BINS_PER_UNIT


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    reject_share: float | None = None,
    max_pairs: int = 50_000,
    id_field: str | None = None,
) -> DataFrame:
    """Score every text with a model trained to rank texts labeled 1 above texts labeled 0.

    Returns each row's id, ``strength``, ``score`` (0 to 1, increasing with strength) and ``accepted``.
    The lowest ``reject_share`` of texts by strength is rejected; ties at that quantile are accepted. By default,
    the share is the expected fraction of bad texts, estimated from ``labels``. The score equals ``ACCEPT_THRESHOLD``
    at the cutoff. The weights are fitted on at most ``max_pairs`` pairs; all other steps use every row.

    Null, empty and blank texts have a null strength, score 0, and are excluded from training and the quantile.
    Null labels, labels without an id and conflicting labels are ignored. Unless both classes are present there are
    no preference pairs, so all texts tie. If ``docs`` has struct ids, ``id_field`` names the field to join labels on.
    """
    featurized = materialize(
        map_texts(
            select_id_and_text(docs, id_col, text_col),
            text_features,
            "features array<float>",
        )
    )
    label_id = F.col("id")[id_field] if id_field else F.col("id")
    scorable = featurized.where(F.col("features").isNotNull()).select(
        label_id.alias("id"), "features"
    )
    deduplicated = scorable.groupBy("id").agg(F.min("features").alias("features"))
    examples = materialize(
        deduplicated.join(_get_unanimous_labels(labels, id_col, label_col), "id")
    )

    bin_index = _strength_bin(
        *fit_preference_model(sample_preference_pairs(examples, max_pairs), max_pairs)
    )
    histogram = _collect_histogram(scorable, bin_index, F.count("*").alias("n"))
    slope, intercept = _fit_calibration(
        _collect_histogram(
            examples, bin_index, F.count("*").alias("n"), F.sum("label").alias("good")
        )
    )
    expected_bad = histogram["n"] @ sigmoid(-slope * histogram["step"] - intercept)
    cutoff = _find_rejection_threshold(
        histogram,
        expected_bad if reject_share is None else reject_share * histogram["n"].sum(),
    )

    log_odds = (F.col("step") - cutoff) * slope + math.log(
        ACCEPT_THRESHOLD / (1 - ACCEPT_THRESHOLD)
    )
    score = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    return featurized.select("id", bin_index.alias("step")).select(
        F.col("id").alias(id_col),
        (F.col("step") / BINS_PER_UNIT).alias("strength"),
        score.alias("score"),
        (score >= ACCEPT_THRESHOLD).alias("accepted"),
    )


def sample_preference_pairs(examples: DataFrame, max_pairs: int) -> DataFrame:
    """Sample random (``winner``, ``loser``) feature pairs from rows of (``id``, ``features``, ``label``).

    Each of the ``PAIRING_ROUNDS`` rounds hashes the rows into buckets, then pairs the positive and the negative
    example with the lowest hash in each bucket.
    """
    n_positive, n_negative = examples.select(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    n_buckets = max(
        1,
        min(
            n_positive + n_negative,
            4 * min(n_positive, n_negative),
            max_pairs // PAIRING_ROUNDS,
        ),
    )
    candidates = examples.select(
        "id",
        "label",
        F.explode(F.sequence(F.lit(1), F.lit(PAIRING_ROUNDS))).alias("draw"),
    )
    candidates = candidates.withColumn("lot", F.xxhash64("id", "draw"))
    first_ids = [
        F.min_by("id", F.when(F.col("label") == label, F.col("lot")))
        for label in (1, 0)
    ]
    id_pairs = candidates.groupBy("draw", F.pmod("lot", F.lit(n_buckets))).agg(
        first_ids[0].alias("good"), first_ids[1].alias("bad")
    )
    features = examples.select("id", "features")
    pairs = id_pairs.join(features.toDF("good", "winner"), "good").join(
        features.toDF("bad", "loser"), "bad"
    )
    return pairs.select("winner", "loser")


def fit_preference_model(pairs: DataFrame, max_pairs: int) -> tuple[np.ndarray, float]:
    """Fit on up to ``max_pairs`` (``winner``, ``loser``) rows. Return the weights and the mean uncentered strength."""
    sample = (
        pairs.select("winner", "loser")
        .orderBy(F.xxhash64("winner", "loser"))
        .limit(max_pairs)
        .toArrow()
    )
    if not len(sample):
        return np.zeros(N_FEATURES), 0.0
    features = np.concatenate(
        [pc.list_flatten(column) for column in sample.columns]
    ).reshape(2 * len(sample), -1)
    winners, losers = np.vsplit(features, 2)
    scale = features.std(axis=0, dtype=np.float64) + 0.01
    sample_weights = np.full(len(sample), 1 / len(sample))
    weights = (
        fit_logistic_regression(
            (winners - losers) / scale,
            sample_weights,
            np.zeros(len(scale)),
            RIDGE_PENALTY,
        )
        / scale
    )
    return weights, float(features.mean(axis=0, dtype=np.float64) @ weights)


def _get_unanimous_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    parsed_labels = labels.select(
        labels[id_col].alias("id"), labels[label_col].try_cast("int").alias("label")
    )
    mean_labels = (
        parsed_labels.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    return mean_labels.where(F.col("label").isin(0, 1))


def _strength_bin(weights: np.ndarray, mean_strength: float) -> Column:
    strength = (
        sum(F.col("features")[i] * float(weight) for i, weight in enumerate(weights))
        - mean_strength
    )
    bin_index = F.greatest(
        F.least(F.floor(strength * BINS_PER_UNIT), F.lit(MAX_BIN)), F.lit(-MAX_BIN)
    )
    return F.when(F.col("features").isNotNull(), bin_index)


def _collect_histogram(
    df: DataFrame, bin_index: Column, *aggregates: Column
) -> pd.DataFrame:
    return (
        df.groupBy(bin_index.alias("step"))
        .agg(*aggregates)
        .toArrow()
        .sort_by("step")
        .to_pandas()
    )


def _fit_calibration(histogram: pd.DataFrame) -> tuple[float, float]:
    """Fit the log-odds of label 1 as ``slope * step + intercept``. The slope is clamped to be positive."""
    inputs = np.column_stack(
        [histogram["step"] / BINS_PER_UNIT, np.ones(len(histogram))]
    )
    sample_weights = np.concatenate(
        [histogram["good"], histogram["n"] - histogram["good"]]
    )
    slope, intercept = fit_logistic_regression(
        np.vstack([inputs, -inputs]), sample_weights, np.array([1.0, 0.0]), ridge=0.1
    )
    return max(float(slope), 0.01) / BINS_PER_UNIT, float(intercept)


def _find_rejection_threshold(histogram: pd.DataFrame, n_rejected: float) -> float:
    """Return the midpoint of the highest gap between bins that has at most ``n_rejected`` texts below it."""
    bins = histogram["step"].to_list() or [0]
    first_accepted = min(
        int(np.searchsorted(histogram["n"].cumsum(), round(n_rejected), side="right")),
        len(bins) - 1,
    )
    previous_bin = bins[first_accepted - 1] if first_accepted else bins[0] - 1
    return (previous_bin + bins[first_accepted]) / 2

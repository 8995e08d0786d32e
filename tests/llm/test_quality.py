"""Test the Bradley-Terry quality classifier: model fitting, label leakage and acceptance thresholds."""

import shutil
import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from trajmill.llm import queries
from trajmill.llm.logistic import sigmoid
from trajmill.llm.quality import ACCEPT_THRESHOLD, fit_preference_model, score_quality

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed):
    """Generate text corrupted with either all caps and exclamation marks or repeated symbols."""
    return (
        prose(seed).upper().replace(" ", "!! ")
        if seed % 2
        else prose(seed).replace(" ", "### ")
    )


ROWS = [
    (n, make_low_quality_text(n) if n % 5 == 0 else prose(n, n - 95))
    for n in range(100, 300)
]


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [
        (None, 0),
        (1, 1),
        (5, None),
        (6, 7),
        (100, 0),
        (299, 0),
        (299, 1),
        (5000, 1),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(
            [*((n, int(n % 5 > 0)) for n in range(100, 200)), *edge_cases],
            LABELS_SCHEMA,
        )
    )


def test_fit_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    left_features, right_features = rng.normal(size=(2, 5000, 3))
    left_wins = rng.random(5000) < sigmoid(
        (left_features - right_features) @ true_weights
    )
    pairs = [
        (a, b) if wins else (b, a)
        for a, b, wins in zip(
            left_features.tolist(), right_features.tolist(), left_wins
        )
    ]
    fitted_weights, _ = fit_preference_model(
        spark.createDataFrame(pairs, "winner array<float>, loser array<float>"), 4000
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.2)


def test_classifies_unlabelled_texts_and_handles_edge_case_rows(spark, labels):
    scored_rows = score_quality(
        documents(spark, [*ROWS, *EDGE_CASE_ROWS]), labels
    ).collect()
    assert len(scored_rows) == len(ROWS) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= ACCEPT_THRESHOLD)
        for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [rows_by_id[n].accepted for n in range(200, 300)] == [
        n % 5 > 0 for n in range(200, 300)
    ]
    assert {rows_by_id[n][1:] for n in (1, 2, 3)} == {(None, 0.0, False)}
    assert len({row for row in scored_rows if row.doc_id == 5}) == 1


def test_accepts_all_ties_at_quantile_threshold(spark, labels):
    rows = [
        (100, make_low_quality_text(100)),
        (105, make_low_quality_text(105)),
        *[(101, prose(1))] * 12,
    ]
    scores_df = score_quality(documents(spark, rows), labels, reject_share=0.67)
    assert scores_df.where("NOT accepted").count() == 2


def test_rejects_configured_fraction(spark, labels):
    scores_pdf = score_quality(
        documents(spark, ROWS), labels, reject_share=0.5
    ).toPandas()
    rejected, accepted = (
        scores_pdf["strength"][scores_pdf["accepted"] == flag] for flag in (False, True)
    )
    assert rejected.max() < accepted.min() == sorted(scores_pdf["strength"])[100]


def test_accepts_all_texts_with_words_when_labels_are_empty(spark):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert (
        sorted_rows(
            score_quality(documents(spark, ROWS[:9]), empty_labels_df).select(
                "accepted"
            )
        )
        == [(True,)] * 9
    )
    assert score_quality(documents(spark, []), empty_labels_df).isEmpty()


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_pdf = pd.read_parquet(data_dir / "labels.parquet")
    labels_pdf["held_out"] = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels_pdf["doc_id"]
    ]
    scores_df = queries.quality_scores(spark, data_dir)
    predictions_pdf = scores_df.toPandas().merge(labels_pdf)
    assert len(predictions_pdf) == len(labels_pdf)
    assert (
        predictions_pdf.query("held_out").dropna().eval("predicted == quality").mean()
        >= 0.97
    )

    shutil.copy(data_dir / "documents.parquet", tmp_path)
    flipped_labels = labels_pdf["quality"].mask(
        labels_pdf["held_out"], 1 - labels_pdf["quality"]
    )
    labels_pdf.assign(quality=flipped_labels).to_parquet(tmp_path / "labels.parquet")
    assert sorted_rows(queries.quality_scores(spark, tmp_path)) == sorted_rows(
        scores_df
    )

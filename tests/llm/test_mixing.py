"""Test token budgets against hand-computed values, and sampling against a sequential reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents
from trajmill.llm import production, queries
from trajmill.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_sources,
)

DOMAINS = {"a": "books", "b": "books", WILDCARD: "web"}


def compute_budgets(spark, available_tokens, config):
    rows = [(*leaf, n_tokens) for leaf, n_tokens in available_tokens.items()]
    leaves_df = spark.createDataFrame(
        rows, "lang string, source string, supply long"
    ).coalesce(1)
    return {
        (row.lang, row.source): row.budget
        for row in allocate_leaf_budgets(leaves_df, config).collect()
    }


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        pytest.param([900, 900, 900, 900], [100, 100, 200, 400], id="enough"),
        pytest.param(
            [30, 900, 900, 900], [30, 170, 200, 400], id="the-sibling-source-helps"
        ),
        pytest.param(
            [30, 50, 900, 900], [30, 50, 320, 400], id="then-the-other-language"
        ),
        pytest.param([30, 50, 70, 900], [30, 50, 70, 650], id="then-the-other-domain"),
        pytest.param([30, 50, 0, 90], [30, 50, 0, 90], id="too-little"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, supplies, expected
):
    leaves = [("en", "a"), ("en", "b"), ("de", "a"), ("en", "c")]
    budgets = compute_budgets(
        spark,
        dict(zip(leaves, supplies)),
        MixtureConfig(DOMAINS, total_tokens=800, max_epochs=1),
    )
    assert budgets == dict(zip(leaves, expected))


def test_integer_budgets_sum_to_total_and_respect_max_epochs_and_zero_weights(spark):
    config = MixtureConfig(
        source_weights={"a": 100, "z": 0}, total_tokens=1025, max_epochs=2.5
    )
    budgets = compute_budgets(
        spark, {("en", source): 1000 for source in "bcdz"} | {("en", "a"): 10}, config
    )
    assert (budgets["en", "a"], budgets["en", "z"]) == (25, 0)
    assert sorted(budgets["en", source] for source in "bcd") == [333, 333, 334]


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("trajmill.skew.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["a", "b", None]
    rows = [
        (n, "word " * rng.randrange(30), rng.choice(["en", "de"]), rng.choice(sources))
        for n in range(10, 900)
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS, *[rows[0]] * 5])
    config = MixtureConfig(
        DOMAINS, {"books": 2}, total_tokens=9000, max_epochs=2.7, seed=broadcast_rows
    )

    hash_cols = [
        F.xxhash64(
            F.lit(config.seed), F.lit(n).cast("long"), F.xxhash64("doc_id", "text")
        )
        for n in range(3)
    ]
    docs_by_leaf, available_tokens = {}, Counter()
    for doc_id, text, lang, source, *epoch_hashes in docs.select(
        "doc_id", "text", "lang", "source", *hash_cols
    ).collect():
        leaf, n_tokens = (lang or "unknown", source or "unknown"), len(
            (text or "").split()
        )
        available_tokens[leaf] += n_tokens
        for sort_key in enumerate(epoch_hashes):
            docs_by_leaf.setdefault(leaf, {}).setdefault(sort_key, []).append(
                (doc_id, n_tokens)
            )
    expected = []
    for leaf, remaining_budget in compute_budgets(
        spark, available_tokens, config
    ).items():
        for (epoch, _), tied_docs in sorted(docs_by_leaf[leaf].items()):
            expected += [
                (doc_id, epoch) for doc_id, _ in tied_docs if remaining_budget > 0
            ]
            remaining_budget -= sum(n_tokens for _, n_tokens in tied_docs)

    mixed_df = mix_sources(docs, config)
    assert mixed_df.columns == docs.columns
    assert sorted_rows(mixed_df.select("doc_id", "epoch")) == sorted_rows(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no-rows", "no-tokens"]
)
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows), MixtureConfig(total_tokens=10)).isEmpty()


def test_config_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixtureConfig(lang_weights={"en": -1})


def test_query_meets_target_weights_without_python_udfs_or_text_shuffle(
    spark, data_dir, capsys
):
    mixture_df = queries.source_mixture(spark, data_dir)
    mixture_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "hashpartitioning", "NestedLoop")
    )
    domain_tokens = mixture_df.toPandas().groupby("domain")["n_tokens"].sum()
    assert (domain_tokens / domain_tokens.sum()).to_dict() == pytest.approx(
        production.MIXTURE_CONFIG.domain_weights, abs=0.04
    )

"""Test exact deduplication against the reference SQL, and check the properties of its fingerprint shuffle."""

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, sorted_rows, documents, prose
from trajmill.llm import exact_dedup, golomb, queries
from trajmill.llm.exact_dedup import find_exact_duplicates, mark_duplicate_candidates


def run_reference_sql(docs):
    connection = duckdb.connect()
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    return sorted_rows(
        connection.sql(queries.sql_statement("exact_duplicate_groups")).fetchall()
    )


@given(st.lists(st.integers(0, 2**62 - 1) | st.integers(0, 5), min_size=1))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.sort(values))).tolist() == sorted(values)


def test_golomb_code_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(2**30, size=2**14))
    assert 8 * len(golomb.encode(values)) / len(values) < 30 - 14 + 1.6


@pytest.mark.parametrize("fingerprint_bits", [44, 3], ids=["usual", "all-collide"])
def test_groups_match_reference_sql_with_edge_cases_and_hot_key(
    spark, fingerprint_bits
):
    text_variants = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        " a b",
        "a b\n",
        "a b ",
        "a\xa0b",
        "A b",
        "a\x1cb",
    ]
    texts = [
        *text_variants,
        LONG_TEXT + ".",
        LONG_TEXT,
        *["hot"] * 40,
        *map(prose, range(1, 60)),
    ]
    docs = documents(spark, [*zip(range(900, 0, -1), texts), *EDGE_CASE_ROWS])
    assert sorted_rows(
        find_exact_duplicates(docs, fingerprint_bits=fingerprint_bits)
    ) == run_reference_sql(docs)


def test_only_candidates_keep_text_and_hot_key_is_sent_twice_per_partition(
    spark, monkeypatch
):
    materialize = exact_dedup.materialize
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[-1],
    )
    fingerprint = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") == 2999, 1)
        .otherwise(F.col("id"))
    )
    input_df = spark.range(3000, numPartitions=4).withColumns(
        {
            "text": F.lit("text"),
            "fingerprint": fingerprint,
            "sender": F.spark_partition_id(),
        }
    )
    candidates_df = mark_duplicate_candidates(input_df, 12).where(F.isnotnull("text"))
    assert {row.id for row in candidates_df.collect()} == {1, 2999, *range(0, 3000, 3)}
    assert (
        sum(len(golomb.decode(message.code)) for message in captured_dfs[0].collect())
        == 2000 + 4 * 2
    )


def test_owner_partition_count_scales_to_keep_partition_size_bounded(
    spark, monkeypatch
):
    materialize = exact_dedup.materialize
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[-1],
    )
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", 100)
    docs = documents(
        spark, [(doc_id, f"text {doc_id % 1900}") for doc_id in range(2000)]
    )
    assert sorted_rows(find_exact_duplicates(docs)) == run_reference_sql(docs)
    messages_pdf = captured_dfs[0].toPandas()
    partition_sizes = (
        messages_pdf["code"]
        .map(golomb.decode)
        .map(len)
        .groupby(messages_pdf["owner"])
        .sum()
    )
    assert len(partition_sizes) == 20 and partition_sizes.max() < 150


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert sorted_rows(
        queries.exact_duplicate_groups(spark, data_dir)
    ) == run_reference_sql(docs)

"""Test SimHash deduplication and the underlying connected components algorithm against brute force."""

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sorted_rows,
    component_ids,
    documents,
    prose,
)
from tests.support.limits import CLUSTER_LIKE_CONF, session_conf
from trajmill.llm import batches, components, queries, simhash


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def find_close_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_duplicates(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return list(
        zip(ids, fingerprints, component_ids(ids, find_close_pairs(fingerprints, 3)))
    )


@given(
    st.text("aB Ä\t\n\x0b\x1c\xa0", max_size=40), st.integers(1, 4), st.integers(1, 50)
)
def test_fingerprint_matches_reference_for_any_chunk_size(
    text, shingle_size, chunk_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "PIECE_BYTES", chunk_bytes)
        assert simhash.fingerprint(
            text.encode(), shingle_size, 42
        ) % 2**64 == reference_fingerprint(text, shingle_size)


def test_groups_match_brute_force_with_edge_cases_and_near_duplicates(spark):
    near_duplicates = [f"{prose(n % 3 + 1, 900)} Copy {n}" for n in range(30)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*near_duplicates, LONG_TEXT.upper(), *["hot"] * 20], 10),
    ]
    actual = simhash.simhash_duplicates(documents(spark, rows)).collect()
    assert sorted_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sorted_rows(brute_force_duplicates(rows))
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    assert (
        len({row.fingerprint for row in actual})
        > len({row.component_id for row in actual}) + 5
    )


@pytest.mark.parametrize(("distance", "broadcast_rows"), [(3, 1000), (1, 0)])
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, monkeypatch, distance, broadcast_rows
):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 30)
    monkeypatch.setattr("trajmill.skew.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    fingerprints = list(
        {
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))) - 2**63
            for _ in range(500)
        }
    )
    nodes_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "node long"
    ).coalesce(2)
    edges = [
        (fingerprints.index(high), fingerprints.index(low))
        for high, low in simhash.find_near_duplicate_edges(nodes_df, distance).collect()
    ]
    expected = component_ids(fingerprints, find_close_pairs(fingerprints, distance))
    assert component_ids(fingerprints, edges) == expected
    assert 1 < len(set(expected)) < len(fingerprints)


def test_star_contraction_handles_chains_and_hubs_across_tasks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "BATCHES_PER_CONTRACTION", 1)
    shuffled_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *itertools.pairwise(range(100, 160)),
        *((299, n) for n in range(200, 299)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], components.EDGE_SCHEMA
    )
    with session_conf(spark, CLUSTER_LIKE_CONF):
        actual = sorted_rows(components.contract_to_stars(edges_df))
    assert actual == sorted_rows(
        (node, root)
        for node, root in enumerate(component_ids(range(300), edges))
        if node != root
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.simhash_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_duplicates(rows)
    ]
    assert sorted_rows(
        queries.simhash_near_duplicates(spark, data_dir).drop("kept")
    ) == sorted_rows(expected)

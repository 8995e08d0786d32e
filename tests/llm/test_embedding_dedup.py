"""Test the subspace pigeonhole join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import sorted_rows, component_ids, with_conflicting_columns
from trajmill.llm import embedding_dedup, queries
from trajmill.llm.subspaces import Subspaces, normalize_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(rows, min_cosine):
    groups = {}
    for idx, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            groups.setdefault((label, len(vector)), {})[idx] = np.divide(
                vector, math.hypot(*vector)
            )
    edges = []
    for group in groups.values():
        indices, unit_vectors = list(group), np.array(list(group.values()))
        edges += [
            (indices[i], indices[j])
            for i, j in np.argwhere(unit_vectors @ unit_vectors.T >= min_cosine)
            if i != j
        ]
    ids = [vec_id for vec_id, _, _ in rows]
    degrees = np.bincount([src for src, _ in edges], minlength=len(rows)).tolist()
    return sorted_rows(
        (i, n, min_id, i == min_id)
        for i, n, min_id in zip(ids, degrees, component_ids(ids, edges))
    )


def make_clustered_vectors(dims, n_vectors):
    """Generate vectors clustered around a few centroids, so that many cosine similarities are close to 0.93."""
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(6, dims))
    return centroids[rng.integers(6, size=n_vectors)] + rng.normal(
        0, 0.33, (n_vectors, dims)
    )


@pytest.mark.parametrize(
    ("cell_rows", "tile_rows"),
    [(2048, 4096), (8, 25)],
    ids=["one-cell", "grid-and-tiles"],
)
def test_edge_counts_and_groups_match_brute_force(
    spark, monkeypatch, cell_rows, tile_rows
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    vectors = [
        *make_clustered_vectors(20, 300).tolist(),
        *make_clustered_vectors(3, 40).tolist(),
    ]
    dense_cluster = (
        vectors[0] + np.random.default_rng(0).normal(0, 1e-3, (120, 20))
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e300, 1e300],
        [1e-300, 1e-300],
    ]
    vectors += [
        *dense_cluster,
        *[vectors[1]] * 30,
        *edge_cases,
        *edge_cases,
        [0.0, 1.0],
        [0.0, 1.0],
        [-0.0, 1.0],
    ]
    rows = [(1000 - idx, vector, idx % 2) for idx, vector in enumerate(vectors)]
    rows += [
        rows[3],
        (None, vectors[5], 1),
        (None, [5.0], 0),
        (1, vectors[0], None),
        (2, vectors[0], None),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(3))
    assert sorted_rows(
        embedding_dedup.find_embedding_duplicates(df, 0.93, group_col="label")
    ) == brute_force_duplicates(rows, 0.93)


def test_blocking_keeps_all_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(0)
    unit_vectors, directions = (
        normalize_vectors(rng.normal(size=(1000, 64))) for _ in range(2)
    )
    orthogonal = normalize_vectors(
        directions
        - (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    subspaces = Subspaces(64, 0.93, 8, seed=0)
    projections = zip(
        subspaces.project(unit_vectors),
        subspaces.project(0.93 * unit_vectors + math.sqrt(1 - 0.93**2) * orthogonal),
    )
    is_candidate = np.any(
        [
            subspaces.within_budget(block, *pair)
            for block, pair in enumerate(projections)
        ],
        axis=0,
    )
    assert is_candidate.diagonal().all() and is_candidate.mean() < 0.005


def test_empty_input_returns_no_groups(spark):
    assert embedding_dedup.find_embedding_duplicates(
        spark.createDataFrame([], SCHEMA), 0.9
    ).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(data_dir / "embeddings.parquet").to_pylist()
    ]
    assert sorted_rows(
        queries.embedding_near_duplicates(spark, data_dir)
    ) == brute_force_duplicates(rows, 0.93)

"""Similarity search and family clustering are exact for any bucket size and scale linearly on near-duplicates."""

import itertools
import random

import pytest

from tests.support.tables import collect_sorted_tuples
from trajmill.operators import graph, similarity

ENERGIES_SCHEMA = "target string, hit string, mean_energy double"


def make_profile_table(spark, profiles):
    rows = [
        ("T", hit, ",".join(map(str, sorted(features))))
        for hit, features in profiles.items()
    ]
    return spark.createDataFrame(rows, "target string, hit string, profile string")


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    "lengths", [{100: 1}, {100: 2}, {100: 3}, {4: 3, 7: 2}], ids=str
)
def test_nearest_hits_and_families_match_brute_force(spark, monkeypatch, lengths):
    monkeypatch.setattr(similarity, "SIGNATURE_LENGTHS", lengths)
    monkeypatch.setattr(similarity, "HAND_SIZE", 3)
    monkeypatch.setattr(similarity, "LANE_SIZE", 20)
    rng = random.Random(sum(lengths.values()))
    profiles = {
        f"Hit{n}": set(rng.sample(range(14), rng.choice([1, 2, 4, 5, 7, 8, 10])))
        for n in range(400)
    }
    profiles_df = make_profile_table(spark, profiles)

    expected = []
    for hit, features in sorted(profiles.items()):
        scores = sorted(
            (
                jaccard(features, other_features)
                for other_hit, other_features in profiles.items()
                if other_hit != hit
            ),
            reverse=True,
        )
        expected += [
            (hit, rank, score)
            for rank, score in enumerate(scores[:5], 1)
            if score >= 0.7
        ]
    assert (
        collect_sorted_tuples(
            similarity.find_nearest_hits(profiles_df),
            "hit",
            "neighbour_rank",
            "similarity",
        )
        == expected
    )

    edges = [
        (a, b)
        for a, b in itertools.combinations(profiles, 2)
        if jaccard(profiles[a], profiles[b]) >= 0.8
    ]
    families = similarity.cluster_hit_families(
        profiles_df, spark.createDataFrame([], ENERGIES_SCHEMA)
    )
    assert dict(
        collect_sorted_tuples(families, "hit", "family")
    ) == reference_components(profiles, edges)


def test_near_duplicates_avoid_all_pairs_comparison(spark, monkeypatch):
    profiles_df = make_profile_table(
        spark, {f"Hit{n}": {n, *range(5000, 5010)} for n in range(2000)}
    )
    generate_pairs, pair_counts = similarity._meet, []

    def spy_generate_pairs(*args):
        pairs = generate_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(similarity, "_meet", spy_generate_pairs)
    assert collect_sorted_tuples(
        similarity.find_nearest_hits(profiles_df, threshold=0.8)
        .groupBy("similarity")
        .count(),
        "count",
    ) == [(10_000,)]
    assert set(
        collect_sorted_tuples(
            similarity.cluster_hit_families(
                profiles_df, spark.createDataFrame([], ENERGIES_SCHEMA)
            ),
            "family_size",
        )
    ) == {(2000,)}
    assert max(pair_counts) < 2000**2 / 5


def test_oversized_profile_does_not_change_buckets_of_other_profiles(spark):
    rng = random.Random(0)
    profiles = {f"Hit{n}": set(rng.sample(range(40), 12)) for n in range(100)}
    before, after = (
        collect_sorted_tuples(
            similarity._build_inverted_index(
                make_profile_table(spark, input_profiles), 0.7
            ).filter("size = 12"),
            "signature",
            "bucket_size",
        )
        for input_profiles in (profiles, profiles | {"huge": set(range(1000))})
    )
    assert before == after


def test_star_contraction_finds_components_of_chains_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(graph, "ONE_TASK_EDGES", 0)
    nodes = [f"n{node_id}" for node_id in random.Random(0).sample(range(1000), 60)]
    edges = [
        *itertools.pairwise(nodes[:30]),
        *[(nodes[30], leaf) for leaf in nodes[30:]],
        (nodes[1], nodes[0]),
    ]
    edges_df = spark.createDataFrame(
        [("T", *edge) for edge in edges], "target string, a string, b string"
    )
    components = dict(
        collect_sorted_tuples(graph.connected_components(edges_df), "node", "component")
    )
    assert {node: components.get(node, node) for node in nodes} == reference_components(
        nodes, edges
    )

"""Hand-computed occupancy, energy and landscape test cases, and estimator tests on inputs with known results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import error_bounds
from tests.support.tables import timestamp_at, make_spark_table, collect_sorted_tuples
from trajmill.operators import (
    binding_energy,
    bootstrap,
    clustering,
    energy_model,
    occupancy,
    tiers,
)

HIT = ("T", "Hit1")
POINTS_SCHEMA = "target string, hit string, time_ps double, pc1 double, pc2 double"
TOTALS_SCHEMA = "target string, hit string, frame bigint, delta double"


def make_fingerprint_tables(spark, n_frames, cells):
    frames = [
        (*HIT, frame, 0.0, None, None, None, timestamp_at(0))
        for frame in range(n_frames)
    ]
    rows = [
        (*HIT, frame, "MOL1", residue, interaction)
        for frame, residue, interaction in cells
    ]
    return make_spark_table(spark, "fingerprint_cells", rows), make_spark_table(
        spark, "traj_frames", frames
    )


def make_binned_points(spark, counts):
    """Build points with the given count in each (x, y) bin. Bins 0 and 31 must occur on both axes."""
    coords = [bin_xy for bin_xy, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(
        [(*HIT, float(i), float(x), float(y)) for i, (x, y) in enumerate(coords)],
        POINTS_SCHEMA,
    )


def test_top_contacts_sum_chains_renumber_once_and_use_strict_threshold(spark):
    counts = {
        ("ALA10.A", "HBDonor"): 10,
        ("ALA10.B", "HBDonor"): 5,
        ("GLY11.A", "VdWContact"): 1,
        ("GLY11.A", "Hydrophobic"): 2,
        ("SER12.A", "Hydrophobic"): 2,
        ("SER12.A", "VdWContact"): 4,
        ("THR13", "HBAcceptor"): 8,
    }
    cells = [(frame, *feature) for feature, n in counts.items() for frame in range(n)]
    renumbering = spark.createDataFrame(
        [(*HIT, "ALA10", "SER12"), (*HIT, "SER12", "SER842")],
        "target string, hit string, topology_label string, structure_label string",
    )
    renumbered = occupancy.renumber_residues(
        occupancy.compute_occupancies(*make_fingerprint_tables(spark, 20, cells)),
        renumbering,
    )
    assert collect_sorted_tuples(
        occupancy.get_top_contacts(renumbered, 0.15),
        "residue_rank",
        "residue",
        "bar_start",
        "occupancy",
    ) == [
        (1, "SER12", 0.0, 0.75),
        (2, "THR13", 0.0, 0.4),
        (3, "SER842", 0.0, 0.1),
        (3, "SER842", 0.1, 0.2),
    ]


def test_missing_energy_is_not_treated_as_zero(spark):
    energies = {"complex": -100.0, "receptor": -70.0, "ligand": -20.0}
    rows = [
        (*HIT, frame, part, "EEL", energy, timestamp_at(0))
        for frame in (0, 1)
        for part, energy in energies.items()
    ]
    deltas = binding_energy.compute_frame_deltas(
        make_spark_table(spark, "energy_terms", rows[:-1])
    )
    assert collect_sorted_tuples(deltas, "frame", "term", "delta") == [
        (0, "EEL", -10.0),
        (0, "TOTAL", -10.0),
    ]


def test_entropy_correction_is_finite_after_steric_clash(spark):
    series = {"pair": [-11.0, -9.0], "single": [-5.0], "clash": [0.0, 9000.0]}
    rows = [
        ("T", hit, frame, term, fraction * energy)
        for hit, energies in series.items()
        for frame, energy in enumerate(energies)
        for term, fraction in {"VDWAALS": 0.25, "EEL": 0.75, "TOTAL": 1.0}.items()
    ]
    deltas = spark.createDataFrame(
        rows, "target string, hit string, frame bigint, term string, delta double"
    )
    corrections = dict(
        collect_sorted_tuples(
            binding_energy.compute_entropy_corrections(deltas, 300.0),
            "hit",
            "entropy_cost",
        )
    )
    assert corrections == approx(
        {"pair": 0.60723319, "single": 0.0, "clash": 4500 - 0.59616124 * np.log(2)}
    )


def test_pareto_tiers_follow_dominance_chains_and_ties_share_a_tier(spark, monkeypatch):
    monkeypatch.setattr(tiers, "BLOCK_HITS", 2)
    costs = {
        "a": (1.0, 5.0),
        "a2": (1 + 1e-12, 5.0),
        "b": (2.0, 1.0),
        "c": (2.0, 5.0),
        "d": (0.0, None),
    }
    rows = [
        ("T", hit, *hit_costs)
        for hit, hit_costs in (costs | {"e": (3.0, None)}).items()
    ] + [("U", "a", 9.0, 9.0)]
    hits = spark.createDataFrame(
        rows, "target string, hit string, one double, other double"
    )
    actual = collect_sorted_tuples(
        tiers.assign_pareto_tiers(hits, [F.col("one"), F.col("other")]),
        "target",
        "hit",
        "n_beaten_by",
        "tier",
    )
    assert [row[2:] for row in actual] == [
        (0, 1),
        (0, 1),
        (0, 1),
        (3, 2),
        (0, 1),
        (5, 3),
        (0, 1),
    ]


@pytest.mark.parametrize("n_costs", [1, 3, 4])
def test_divide_and_conquer_pareto_tiers_match_brute_force(spark, monkeypatch, n_costs):
    monkeypatch.setattr(tiers, "BLOCK_HITS", 300)
    monkeypatch.setattr(tiers, "DIRECT_PAIRS", 4)
    # The maximum value (11) is a sentinel for a null cost.
    costs = np.random.default_rng(n_costs).integers(12, size=(600, n_costs))
    weakly_dominates = (costs[:, None] <= costs).all(axis=2)
    dominates = weakly_dominates & ~weakly_dominates.T
    expected = np.zeros(len(costs), int)
    for hit in np.argsort(costs.sum(axis=1)):
        expected[hit] = expected[dominates[:, hit]].max(initial=0) + 1
    rows = [
        ("T", f"{hit:03d}", hit_costs)
        for hit, hit_costs in enumerate(costs.astype(float).tolist())
    ]
    hits = spark.createDataFrame(
        rows, "target string, hit string, own array<double>"
    ).coalesce(2)
    tiers_df = tiers.assign_pareto_tiers(
        hits, [F.nullif(F.col("own")[i], F.lit(11.0)) for i in range(n_costs)]
    )
    assert [
        row[1:] for row in collect_sorted_tuples(tiers_df, "hit", "n_beaten_by", "tier")
    ] == list(zip(dominates.sum(axis=0), expected))


def test_bootstrap_is_independent_of_row_order_for_long_and_short_series(
    spark, monkeypatch
):
    monkeypatch.setattr(bootstrap, "BLOCK_FRAMES", 200)
    rng = np.random.default_rng(0)
    series = {
        "long": rng.exponential(5, 900) - 40,
        "pair": [1.0, 2.0],
        "flat": [3.0] * 300,
        "single": [1.0],
    }
    rows = [
        ("T", hit, 5 * i, float(value))
        for hit, values in series.items()
        for i, value in enumerate(values)
    ]
    totals = spark.createDataFrame(rows, TOTALS_SCHEMA)
    intervals, reordered_intervals = (
        bootstrap.compute_bootstrap_intervals(df).sort("hit").toPandas()
        for df in (totals, totals.sort(F.desc("delta")))
    )
    error_bounds.binding_energy_bootstrap(
        intervals, {"frame_totals": totals.toPandas()}
    )
    pd.testing.assert_frame_equal(intervals, reordered_intervals, rtol=1e-12)


def test_block_draw_counts_sum_to_series_length():
    n_values = 4 * bootstrap.BLOCK_FRAMES + 100
    draw_counts = np.array(
        [
            bootstrap.sample_block_draw_counts(block, n_values, seed=7)
            for block in range(5)
        ]
    )
    assert set(draw_counts.sum(axis=0)) == {n_values}
    assert (draw_counts[4].mean(), draw_counts[4].var()) == (
        approx(100, rel=0.02),
        approx(100, rel=0.15),
    )


@pytest.mark.parametrize(
    "block_points", [65_536, 200], ids=["in-one-task", "in-passes"]
)
def test_clustering_handles_outliers_duplicates_and_constant_axis(
    spark, monkeypatch, block_points
):
    monkeypatch.setattr(clustering, "BLOCK_POINTS", block_points)
    rng = np.random.default_rng(0)
    blobs = np.concatenate(
        [rng.normal(centre, 0.2, (300, 2)) for centre in [(0, 0), (3, 0), (0, 3)]]
    )
    distant_blob = rng.normal((40, 40), 0.2, (10, 2))
    systems = {
        "outlier": [*blobs, (1e6, 1e6)],
        "small_group": [*blobs, *distant_blob, (1e4, 1e4)],
        "copies": [(0, 0)] * 500 + [(0, 1), (0, 2), (0, 3)],
        "too_few": [(0, 0), (1, 1), (2, 2)] * 100,
    }
    rows = [
        ("T", hit, float(i), float(x), float(y))
        for hit, coords in systems.items()
        for i, (x, y) in enumerate(coords)
    ]
    points = spark.createDataFrame(rows, POINTS_SCHEMA).coalesce(2)
    clusters = clustering.cluster_points(points).toPandas()
    error_bounds.conformation_clusters(
        clusters, {"pc_series_combine": points.toPandas()}
    )

    assignments = clusters.merge(points.toPandas()).query("hit == 'small_group'")
    reference_inertia = sum(
        len(group) * group.var(axis=0).sum()
        for group in (blobs[:600], blobs[600:], distant_blob)
    )
    assert (
        assignments.eval("(pc1 - centre_pc1) ** 2 + (pc2 - centre_pc2) ** 2").sum()
        <= 1.01 * reference_inertia
    )


def test_lloyd_iterations_recover_from_degenerate_initial_centres(spark, monkeypatch):
    coords = np.random.default_rng(0).normal(size=(40, 2)) + np.repeat(
        [(0, 0), (90, 0), (0, 400), (2000, 0)], 10, 0
    )
    points = spark.createDataFrame(
        [(*HIT, float(i), *xy) for i, xy in enumerate(coords.tolist())], POINTS_SCHEMA
    )
    monkeypatch.setattr(
        clustering, "_start", np.zeros(clustering.N_RUNS, clustering._RUN_DTYPE).copy
    )
    clusters = clustering.cluster_points(points).toPandas()
    centres = (
        clusters.groupby("cluster_no")[["centre_pc1", "centre_pc2"]].first().to_numpy()
    )
    nearest_centre = np.square(coords[:, None] - centres).sum(2).argmin(1)
    assert (
        len(centres) == 4
        and clusters.sort_values("time_ps")["cluster_no"].tolist()
        == nearest_centre.tolist()
    )


def test_clustering_handles_coordinates_near_float_max(spark):
    coords = [
        (1.7e308, 1.7e308),
        (-1.7e308, -1.7e308),
        (1e200, 0.0),
        (0.0, 0.0),
        (1.0, 1.0),
    ]
    points = spark.createDataFrame(
        [(*HIT, float(i), *xy) for i, xy in enumerate(coords)], POINTS_SCHEMA
    )
    assert collect_sorted_tuples(
        clustering.cluster_points(points).where("cluster_no = 0"), "centre_pc1"
    ) == [(0.5,), (0.5,)]


def test_energy_model_predicts_held_out_frames_without_leakage(spark):
    features = np.random.default_rng(0).random((1000, 3)) < 0.5
    energies = features @ [-4.0, -1.0, 2.0] - 20
    inputs = make_fingerprint_tables(
        spark,
        1000,
        [(int(frame), f"ALA{k}", "HBDonor") for frame, k in np.argwhere(features)],
    )
    corrupted_energies = energies + 100 * (np.arange(1000) >= 800)
    totals = spark.createDataFrame(
        [
            (*HIT, frame, float(energy))
            for frame, energy in enumerate(corrupted_energies)
        ],
        TOTALS_SCHEMA,
    )

    labelled = energy_model.build_labelled_frames(*inputs, totals)
    predictions = energy_model.predict(labelled, energy_model.fit(labelled))

    assert [
        predicted
        for _, predicted in collect_sorted_tuples(predictions, "frame", "predicted")
    ] == approx(energies, abs=0.05)
    assert collect_sorted_tuples(
        energy_model.compute_test_errors(predictions), "n_test", "test_rmse"
    ) == [(200, approx(100, abs=0.05))]

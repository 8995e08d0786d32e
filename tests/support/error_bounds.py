"""Assertions for queries that are approximate or may break ties arbitrarily. Each is named after its query."""

import numpy as np
import pandas as pd
from pytest import approx

from tests.support.tables import SqlResults
from trajmill.functions.chemistry import AMINO_ACIDS
from trajmill.keys import BOX, FRAME, SYSTEM, XYZ


def approx_energy_quantiles(actual: pd.DataFrame, sql: SqlResults) -> None:
    groups = sql["energy_frame_deltas"].groupby(["target", "term"])["delta"]
    assert len(actual) == groups.ngroups
    for row in actual.itertuples():
        values = np.sort(groups.get_group((row.target, row.term)))
        assert row.n_values == len(values)
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            ranks = np.flatnonzero(np.abs(values - estimate) < 1e-9) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1
            )


def approx_binding_mode_counts(actual: pd.DataFrame, sql: SqlResults) -> None:
    cells = sql["counted_cells"]
    cells["feature"] = list(zip(cells["residue"], cells["interaction"]))
    frames = cells.groupby(FRAME)["feature"].agg(frozenset).reset_index()
    frames = frames.merge(sql["traj_frames"].drop_duplicates(FRAME))
    frames["day"] = frames["written_at"].dt.date
    assert len(actual) == frames.groupby(["target", "day"]).ngroups
    for row in actual.itertuples():
        cumulative_frames = frames[
            (frames["target"] == row.target) & (frames["day"] <= row.run_date)
        ]
        daily_frames = cumulative_frames[cumulative_frames["day"] == row.run_date]
        assert row.n_frames == len(daily_frames)
        assert row.n_patterns == approx(
            daily_frames["feature"].nunique(), rel=0.05, abs=2
        )
        assert row.n_patterns_so_far == approx(
            cumulative_frames["feature"].nunique(), rel=0.05, abs=2
        )


def binding_energy_bootstrap(actual: pd.DataFrame, sql: SqlResults) -> None:
    groups = sql["frame_totals"].groupby(SYSTEM)["delta"]
    assert len(actual) == (groups.size() > 1).sum()
    for row in actual.itertuples():
        values = groups.get_group((row.target, row.hit)).to_numpy()
        bootstrap_means = (
            np.random.default_rng(0).choice(values, (20_000, len(values))).mean(1)
        )
        bounds = np.quantile(
            bootstrap_means, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf"
        )
        assert (row.n_frames, row.mean_energy) == (
            len(values),
            approx(values.mean(), abs=1e-8),
        )
        assert row.boot_error == approx(
            values.std() / len(values) ** 0.5, rel=0.2, abs=1e-8
        )
        assert bounds[0] - 1e-8 <= row.ci_low <= bounds[1] + 1e-8
        assert bounds[2] - 1e-8 <= row.ci_high <= bounds[3] + 1e-8


def approx_similar_hits(actual: pd.DataFrame, sql: SqlResults) -> None:
    pairs = sql["profile_overlaps"].query(
        "hit != other and 10 * n_shared >= 7 * n_either"
    )
    pairs = pairs.assign(similarity=pairs["n_shared"] / pairs["n_either"]).sort_values(
        "similarity", ascending=False
    )
    pairs["neighbour_rank"] = pairs.groupby(SYSTEM).cumcount() + 1
    rank_cols = [*SYSTEM, "neighbour_rank", "similarity"]
    assert sorted(actual[rank_cols].values.tolist()) == sorted(
        pairs.query("neighbour_rank <= 5")[rank_cols].values.tolist()
    )
    matched = actual.merge(
        pairs,
        left_on=[*SYSTEM, "neighbour", "similarity"],
        right_on=[*SYSTEM, "other", "similarity"],
    )
    assert len(matched.drop_duplicates([*SYSTEM, "neighbour"])) == len(actual)


def conformation_clusters(actual: pd.DataFrame, sql: SqlResults) -> None:
    points = sql["pc_series_combine"]
    eligible_points = points.groupby(SYSTEM).filter(
        lambda system: len(system.drop_duplicates(["pc1", "pc2"])) >= 4
    )
    assert len(actual) == len(eligible_points) == len(actual.merge(eligible_points))
    cost = best_cost = 0.0
    for _, system in actual.merge(eligible_points).groupby(SYSTEM):
        coords, labels = (
            system[["pc1", "pc2"]].to_numpy(),
            system["cluster_no"].to_numpy(),
        )
        sizes = np.bincount(labels).tolist()
        assert len(sizes) == 4 and sizes == sorted(sizes, reverse=True)
        centroids = np.array([coords[labels == k].mean(0) for k in range(4)])
        np.testing.assert_allclose(
            system[["centre_pc1", "centre_pc2"]], centroids[labels], atol=1e-9
        )
        sq_distances = np.square(coords[:, None] - centroids).sum(2)
        assigned_sq_distances = sq_distances[np.arange(len(labels)), labels]
        assert (assigned_sq_distances <= sq_distances.min(1) + 1e-12).mean() >= 0.98
        cost += assigned_sq_distances.sum()
        best_cost += min(_kmeans_cost(coords, seed) for seed in range(10))
    assert cost <= 1.1 * best_cost + 1e-12


def _kmeans_cost(coords: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(coords, axis=0), 4, replace=False
    )
    for _ in range(30):
        sq_distances = np.square(coords[:, None] - centroids).sum(2)
        centroids = np.array(
            [
                coords[sq_distances.argmin(1) == k].mean(0)
                for k in np.unique(sq_distances.argmin(1))
            ]
        )
    return sq_distances.min(1).sum()


def surface_area_series(actual: pd.DataFrame, sql: SqlResults) -> None:
    """Assert that every frame is present and that up to 20 sampled frames match slice-based numerical integration."""
    atoms = sql["sound_positions"]
    atoms = atoms[
        np.isfinite(atoms["mass"])
        & (atoms["mass"] > 0)
        & atoms["resname"].isin([*AMINO_ACIDS, "MOL"])
    ]
    frames = atoms[atoms["resname"] != "MOL"][FRAME].drop_duplicates()
    assert (
        len(actual) == len(frames) == len(actual.merge(frames))
        and (actual["buried_area"] >= 0).all()
    )
    for _, frame in (
        actual.sort_values(FRAME)[:: len(actual) // 20 + 1].merge(atoms).groupby(FRAME)
    ):
        protein, ligand = (
            _surface_area_by_slicing(frame[(frame["resname"] == "MOL") == is_ligand])
            for is_ligand in (False, True)
        )
        expected = {
            "protein_area": protein,
            "ligand_area": ligand,
            "buried_area": protein + ligand - _surface_area_by_slicing(frame),
        }
        for column, area in expected.items():
            assert frame[column].iloc[0] == approx(area, abs=0.01 * area + 0.12)


def _surface_area_by_slicing(atoms: pd.DataFrame, n_slices: int = 100) -> float:
    """Estimate surface area by slicing each sphere into equal-area bands and summing the exposed arcs at mid-height."""
    radius_by_element = {"H": 0.12, "N": 0.155, "O": 0.152, "S": 0.18, "P": 0.18}
    radii = np.array(
        [0.14 + radius_by_element.get(name[:1], 0.17) for name in atoms["atom_name"]]
    )
    coords = atoms[XYZ].to_numpy()
    box = atoms[BOX].to_numpy()
    area = 0.0
    for i, (centre, radius) in enumerate(zip(coords, radii)):
        offsets = coords - centre - box * np.round((coords - centre) / box)
        is_neighbour = (np.linalg.norm(offsets, axis=1) < radius + radii) & (
            np.arange(len(radii)) != i
        )
        (x, y, z), heights = offsets[is_neighbour].T, radius * (
            (2 * np.arange(n_slices)[:, None] + 1) / n_slices - 1
        )
        slice_radii = np.sqrt(radius**2 - heights**2)
        xy_distances = np.hypot(x, y) + 1e-12
        cosine = (
            slice_radii**2
            + xy_distances**2
            + (heights - z) ** 2
            - radii[is_neighbour] ** 2
        ) / (2 * slice_radii * xy_distances)
        half_angles = np.arccos(np.clip(cosine, -1, 1))
        starts = (np.arctan2(y, x) - half_angles) % (2 * np.pi)
        starts, ends = (
            np.sort(np.hstack([a, a - 2 * np.pi]).clip(0, 2 * np.pi))
            for a in (starts, starts + 2 * half_angles)
        )
        exposed_arcs = np.pad(
            starts, ((0, 0), (0, 1)), constant_values=2 * np.pi
        ) - np.pad(ends, ((0, 0), (1, 0)))
        area += exposed_arcs.clip(0).sum() * 2 * radius**2 / n_slices
    return area

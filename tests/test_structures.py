"""Hand-computed geometry test cases, and tests for code paths used only by very large molecules."""

import numpy as np
import pytest
from pytest import approx
from tests.support.molecules import HIT, trajectories
from tests.support.tables import timestamp_at, make_spark_table, collect_sorted_tuples
from trajmill.keys import ATOM, XYZ
from trajmill.operators import contacts
from trajmill.operators.periodic import make_whole
from trajmill.operators.superposition import (
    fit_frames,
    explode_fitted_positions,
    build_reference_structures,
)
from trajmill.operators.surface import compute_surface_areas
from trajmill.operators.trajectories import find_frame_gaps
from trajmill.scratch import materialize


def atom(atom_id, resname="ALA", roles=(), bonded_to=None):
    return *HIT, atom_id, "X", resname, 1, "A", 1, 12.0, list(roles), bonded_to


def make_index_file_df(spark, groups):
    content = "".join(
        f"[ group ]\n{groups.get(group_no, '')}\n" for group_no in range(21)
    )
    return make_spark_table(
        spark, "setup_files", [(*HIT, "index.ndx", timestamp_at(0), content)]
    )


def test_make_whole_unwraps_molecule_longer_than_box(spark):
    chain = np.array([(-0.5 + 0.4 * i, 0.5, 0.5) for i in range(6)])
    traj = trajectories(
        spark, [atom(i) for i in range(1, 7)], [chain % 1, chain + [7, -3, 0]], edge=1.0
    )
    unwrapped_df = make_whole(traj.place(traj.atoms.select(*ATOM, "mol_id")))
    assert np.array(collect_sorted_tuples(unwrapped_df, "frame", "atom_id", *XYZ))[
        :, 2:
    ] == approx(np.vstack([chain, chain]))


def test_frame_gaps_include_truncated_and_missing_frames_at_both_ends(spark):
    complete = [(0, 0, 0), (0, 0, 0.1)]
    truncated = [(0, 0, 0)]
    missing = []
    traj = trajectories(
        spark,
        [atom(1), atom(2)],
        [truncated, complete, missing, complete, truncated, missing],
        edge=1.0,
    )
    gaps = collect_sorted_tuples(
        find_frame_gaps(traj.status(), traj.frames),
        "first_frame",
        "last_frame",
        "n_unsound",
    )
    assert gaps == [(0, 0, 1), (2, 2, 0), (4, 5, 1)]


def test_surface_areas_of_disjoint_periodically_overlapping_and_coincident_spheres(
    spark,
):
    protein_coords = [(0.1, 1, 1)] * 2
    frames = [
        [*protein_coords, ligand_xyz]
        for ligand_xyz in [(2, 1, 1), (3.79, 1, 1), (0.1, 1, 1)]
    ]
    traj = trajectories(spark, [atom(1), atom(2), atom(3, "MOL")], frames, edge=4.0)
    areas = np.array(
        collect_sorted_tuples(
            compute_surface_areas(traj, "MOL"),
            "frame",
            "protein_area",
            "ligand_area",
            "buried_area",
        )
    )
    assert areas[:, 1:] / (4 * np.pi * 0.31**2) == approx(
        np.array([(1, 1, 0), (1, 1, 0.5), (1, 1, 1)]), rel=0.02
    )


def test_superposition_undoes_rotation_but_not_reflection(spark):
    coords = np.array([(1, 1, 1), (2, 1, 1), (1, 3, 1), (1, 1, 4)], float)
    rotated = coords @ [[0, 1, 0], [-1, 0, 0], [0, 0, 1]] + [1, 2, 3]
    traj = trajectories(
        spark,
        [atom(i) for i in range(1, 5)],
        [coords, rotated, coords * [-1, 1, 1]],
        edge=20.0,
    )
    reference = build_reference_structures(
        traj, make_index_file_df(spark, {4: "1 2 3 4", 20: "1 2 3 4"})
    )
    rows = collect_sorted_tuples(
        explode_fitted_positions(fit_frames(traj, reference)), "frame", "atom_id", *XYZ
    )
    fitted_original, fitted_rotated, fitted_mirrored = np.array(rows)[:, 2:].reshape(
        3, 4, 3
    )
    assert fitted_original == approx(coords) and fitted_rotated == approx(coords)
    assert np.linalg.det(fitted_mirrored[1:] - fitted_mirrored[0]) == approx(
        -np.linalg.det(coords[1:] - coords[0])
    )


@pytest.mark.parametrize("edge", [0.3, 2.8, 4.1, 50.0])
def test_distance_join_matches_brute_force_for_any_box_size(spark, edge):
    rng = np.random.default_rng(0)
    coords = rng.uniform(-2, 2, (400, 3)) + edge * rng.integers(-2, 3, (400, 3))
    atoms = [atom(i, "MOL" if i <= 150 else "ALA") for i in range(1, 401)]
    offsets = coords[:150, None] - coords[150:]
    distances = np.linalg.norm(offsets - edge * np.round(offsets / edge), axis=2)
    contacts_df = contacts.find_ligand_contacts(
        trajectories(spark, atoms, [coords], edge), "MOL"
    )
    assert collect_sorted_tuples(contacts_df, "ligand_atom", "protein_atom") == [
        (i + 1, j + 151) for i, j in np.argwhere(distances <= 0.45)
    ]

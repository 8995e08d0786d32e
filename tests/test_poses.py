"""Hand-computed test cases for water, native contacts, contact maps, torsions, ligand efficiency and equilibration."""

import math

from pytest import approx

from tests.support.molecules import HIT, trajectories
from tests.support.tables import make_spark_table, collect_sorted_tuples
from trajmill.operators import binding_energy, contact_maps, solvent, torsions

WATER_ROLES = ["heavy", "donor", "acceptor"]


def make_atom(
    atom_id,
    resname,
    mol_id,
    roles=("heavy",),
    name="X",
    resid=1,
    bonded_to=None,
    mass=12.0,
    system=HIT,
):
    return (
        *system,
        atom_id,
        name,
        resname,
        resid,
        "A",
        mol_id,
        mass,
        None if roles is None else list(roles),
        bonded_to,
    )


def positions_on_x_axis(*frames):
    return [[(x, 1, 1) for x in frame] for frame in frames]


def test_water_is_counted_once_in_shell_of_nearest_heavy_ligand_atom(spark):
    ligand = [
        make_atom(1, "MOL", 1),
        make_atom(2, "MOL", 1, roles=None),
        make_atom(3, "MOL", 1, roles=None, mass=3.0),
    ]
    atoms = [
        *ligand,
        make_atom(4, "SOL", 2, WATER_ROLES),
        make_atom(5, "HOH", 3, WATER_ROLES),
    ]
    frames = positions_on_x_axis([0.1, 0.2, 1.0, 2.9, 0.65], [0.1, 0.2, 1.0, 1.1, 2.0])
    shells = solvent.count_hydration_shell_waters(
        trajectories(spark, atoms, frames, 3.0), "MOL"
    )
    assert collect_sorted_tuples(
        shells, "frame", "n_first_shell", "n_second_shell"
    ) == [(0, 1, 1), (1, 0, 0)]


def test_water_bridge_requires_same_water_bonded_to_ligand_and_protein(spark):
    solute = [
        make_atom(1, "MOL", 1, ["acceptor"]),
        make_atom(2, "SER", 2, ["acceptor"], resid=7),
    ]
    hydrogens = [
        make_atom(atom_id, "SOL", water_id, [], bonded_to=water_id)
        for atom_id, water_id in [(5, 3), (6, 3), (7, 4)]
    ]
    atoms = [
        *solute,
        make_atom(3, "SOL", 3, WATER_ROLES),
        make_atom(4, "SOL", 4, WATER_ROLES),
        *hydrogens,
    ]
    bridged = [1.0, 1.6, 1.3, 2.5, 1.2, 1.4, 2.4]
    misaligned = [1.0, 1.6, 1.3, 2.5, 1.2, 1.21, 2.4]
    separate_waters = [1.0, 2.2, 1.3, 2.5, 1.2, 1.4, 2.4]
    frames = positions_on_x_axis(bridged, misaligned, separate_waters, bridged)
    bridges = solvent.find_water_bridges(trajectories(spark, atoms, frames, 5.0), "MOL")
    assert collect_sorted_tuples(
        bridges, "resname", "resid", "n_present", "mean_waters", "occupancy"
    ) == [("SER", 7, 2, 1.0, 0.5)]


def test_moving_ligand_loses_native_contacts_and_gains_new_ones(spark):
    atoms = [
        make_atom(1, "ALA", 1),
        make_atom(2, "ALA", 1),
        make_atom(3, "ALA", 1),
        make_atom(4, "MOL", 2),
    ]
    frames = positions_on_x_axis(*[[1.0, 1.6, 2.2, x] for x in (1.3, 1.9, 4.0)])
    series = contact_maps.compute_native_contacts(
        trajectories(spark, atoms, frames, 6.0), "MOL"
    )
    expected = [(0, 2, 2, 0, 1.0), (1, 2, 1, 1, 0.5), (2, 2, 0, 0, 0.0)]
    assert (
        collect_sorted_tuples(
            series, "frame", "n_native", "n_kept", "n_new", "kept_share"
        )
        == expected
    )


def test_contact_map_uses_periodic_boundaries_and_skips_sequence_neighbours(spark):
    atoms = [
        make_atom(atom_id, "GLY", 1, name="CA", resid=resid)
        for atom_id, resid in enumerate([1, 3, 4], 1)
    ]
    frames = positions_on_x_axis([0.2, 0.6, 5.7], [0.2, 0.6, 3.0])
    pairs = contact_maps.compute_residue_contacts(
        trajectories(spark, atoms, frames, 6.0)
    )
    expected = [("GLY1.A", "GLY4.A", approx(0.5), 0.5)]
    assert (
        collect_sorted_tuples(
            pairs, "residue_a", "residue_b", "mean_distance", "occupancy"
        )
        == expected
    )


def test_torsions_are_signed_and_use_circular_mean(spark):
    backbone = [
        (resid, name) for resid in (1, 2, 9) for name in torsions.BACKBONE_ATOMS
    ]
    atoms = [
        make_atom(atom_id, "GLY", 1, name=name, resid=resid)
        for atom_id, (resid, name) in enumerate(backbone, 1)
    ]

    def make_frame(psi):
        x = 0.1 * math.cos(math.radians(psi))
        y = 0.1 * math.sin(math.radians(psi))
        collinear_positions = [(x, y, 0.1 * step) for step in range(1, 7)]
        return [(0.1, 0, 0), (0, 0, 0), (0, 3, 0.1), *collinear_positions]

    angles = torsions.compute_backbone_angles(
        trajectories(spark, atoms, [make_frame(150), make_frame(-170)], 3.0)
    )
    first, second, after_gap = collect_sorted_tuples(
        torsions.compute_circular_means(angles),
        "resid",
        "mean_phi",
        "mean_psi",
        "psi_order",
    )
    assert first == (1, None, approx(170), approx(math.cos(math.radians(20))))
    assert (second, after_gap) == ((2, None, None, None), (9, None, None, None))


def test_efficiency_can_rank_small_ligand_above_stronger_binder(spark):
    atom_counts = {"Large": 4, "Small": 1, "Twin": 1, "Apo": 0}
    atoms = [
        make_atom(atom_id, "MOL", 1, system=("T", hit))
        for hit, n_atoms in atom_counts.items()
        for atom_id in range(n_atoms)
    ]
    energies = [
        ("T", hit, energy) for hit, energy in zip(atom_counts, [-8.0, -3.0, -3.0, -1.0])
    ]
    means = spark.createDataFrame(
        energies, "target string, hit string, mean_energy double"
    )
    ranked = binding_energy.rank_by_efficiency(
        means, make_spark_table(spark, "topology_atoms", atoms), "MOL"
    )
    assert collect_sorted_tuples(ranked, "efficiency_rank", "hit", "efficiency") == [
        (1, "Small", 3),
        (2, "Twin", 3),
        (3, "Large", 2),
    ]


def test_equilibration_discards_only_initial_transient(spark):
    series = {
        "Drifting": [4, 3, 2, 1],
        "Flat": [-0.1] * 9,
        "Settling": [10, 0, -21, -19, -21, -19],
        "Single": [5],
    }
    rows = [
        ("T", hit, 700 * i, float(delta))
        for hit, deltas in series.items()
        for i, delta in enumerate(deltas)
    ]
    totals = spark.createDataFrame(
        rows, "target string, hit string, frame long, delta double"
    )
    equilibration = binding_energy.detect_equilibration(totals)
    assert collect_sorted_tuples(
        equilibration, "hit", "first_frame", "n_discarded", "mean_energy", "mean_shift"
    ) == [
        ("Drifting", 700, 1, 2.0, -0.5),
        ("Flat", 0, 0, approx(-0.1), approx(0)),
        ("Settling", 1400, 2, -20.0, approx(-20 + 70 / 6)),
        ("Single", 0, 0, 5.0, 0.0),
    ]

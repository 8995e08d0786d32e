"""Tests for the properties that keep runtime and memory proportional to campaign size."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pytest import approx
from tests.support.molecules import trajectories
from tests.support.tables import collect_sorted_tuples
from tests.test_plans import get_query_plan, get_operators_above_scans
from tests.test_poses import make_atom as residue_atom
from tests.test_poses import positions_on_x_axis
from tests.test_structures import atom, make_index_file_df
from trajmill import skew
from trajmill.campaign import Campaign
from trajmill.jobs import centring
from trajmill.keys import ATOM, SYSTEM, XYZ
from trajmill.operators import solvent, stretches
from trajmill.operators.periodic import make_chunk_whole, make_whole
from trajmill.operators.selections import select_whole_molecules, with_fit_groups
from trajmill.operators.stretches import ATOM_LIST_TYPE
from trajmill.operators.superposition import fit_frames, build_reference_structures
from trajmill.operators.trajectories import Trajectories, place_atoms
from trajmill.plans import catalog
from trajmill.session import run_concurrently
from trajmill.sinks.datasets import write_trajectories


@pytest.fixture
def plans_of(spark, odd_dir, monkeypatch):
    """Return a function that captures the physical plans of a query's Parquet writes and its result.

    The broadcast threshold is lowered so that the topology is too large to broadcast.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def capture_plans(query_name):
        record_plan(catalog.all_queries()[query_name](spark, str(odd_dir)))
        return "\n".join(plans)

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_plan(writer._df) or original_write(writer, path),
    )
    return capture_plans


def packs_positions_before_shuffle(plans):
    """Return whether positions are packed before the shuffle and then reach the cogroup without a window."""
    paths = [
        " ".join(operators) for operators in get_operators_above_scans(plans, "z#")
    ]
    return any(
        "MapInArrow Exchange Sort FlatMapCoGroupsInArrow"
        in path.replace("Project ", "")
        for path in paths
    )


def test_surface_area_packs_positions_before_shuffle(plans_of):
    assert packs_positions_before_shuffle(plans_of("surface_area_series"))


def make_heat_map(colour):
    boxes = [
        [20.0 * x, 12.0 * y, 20.0 * x + 20, 12.0 * y + 12]
        for x in range(32)
        for y in range(32)
    ]
    return pa.array(
        [
            [
                {"kind": "box", "points": points, "colour": colour, "text": ""}
                for points in boxes
            ]
        ]
    )


def test_map_frames_matches_row_based_result_on_unordered_duplicate_input(spark):
    mol_ids = [3, 1, 3, 2, 1, 3, 4, 4, 3]
    atoms = [
        (*atom(i)[:7], mol_id, *atom(i)[8:]) for i, mol_id in enumerate(mol_ids, 1)
    ]
    clean_traj = trajectories(
        spark, atoms, np.random.default_rng(0).uniform(-4, 4, (20, 10, 3)), edge=2.0
    )
    renumbered = {"frame": F.col("frame") * 5000 - 40_000}
    positions = (
        clean_traj.positions.union(clean_traj.positions)
        .withColumns(renumbered)
        .orderBy("x")
    )
    traj = Trajectories(
        clean_traj.atoms, clean_traj.frames.withColumns(renumbered), positions
    )
    selected_atoms = traj.atoms.select(*ATOM, "mol_id")

    arrays_df = traj.map_frames(
        selected_atoms,
        lambda chunk: [make_chunk_whole(chunk).atom_lists()],
        f"atoms {ATOM_LIST_TYPE}",
    )

    actual = collect_sorted_tuples(
        arrays_df.select("frame", F.inline("atoms")), "frame", "atom_id", *XYZ
    )
    expected = collect_sorted_tuples(
        make_whole(traj.place(selected_atoms)), "frame", "atom_id", *XYZ
    )
    assert len(actual) == 20 * 9 and np.array(actual) == approx(
        np.array(expected), abs=1e-12
    )


def has_explicit_partition_count(plans):
    """Return whether frame chunks are repartitioned into more than the session's three shuffle partitions."""
    return any(
        int(n) > 3
        for n in re.findall(r"stretch#\w+, (\d+)\), REPARTITION_BY_NUM", plans)
    )


def test_water_bridge_partition_count_scales_with_positions(plans_of, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000)
    assert has_explicit_partition_count(plans_of("water_bridge_occupancy"))


def find_topology_broadcasts(plans):
    join_key_pattern = "atom_id|_atom|carrier|ordinal|topology_label"
    return re.findall(rf"BroadcastHashJoin \[[^\]]*(?:{join_key_pattern})#.*", plans)


def test_ingest_packs_positions_before_shuffle(plans_of):
    assert packs_positions_before_shuffle(plans_of("trajectory_ingest"))


def test_superposition_packs_positions_before_shuffle(plans_of):
    assert packs_positions_before_shuffle(plans_of("superposed_positions"))


def test_contact_search_uses_hash_as_leading_sort_key(plans_of):
    leading_sort_keys = re.findall(
        r"Sort \[(\w+)#.*(?:cell|carrier)#", plans_of("interaction_fingerprint")
    )
    assert (
        sum(key.startswith("_w") for key in leading_sort_keys) == 2
        and "frame" not in leading_sort_keys
    )


def test_hydration_partition_count_scales_with_positions(plans_of, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000)
    assert has_explicit_partition_count(plans_of("ligand_hydration_series"))


def test_centring_packs_positions_before_shuffle(plans_of):
    assert packs_positions_before_shuffle(plans_of("trajectory_centring_job"))


def test_shared_components_pack_positions_before_shuffle(plans_of):
    assert packs_positions_before_shuffle(plans_of("target_shared_components"))


def test_selection_comparison_does_not_broadcast_atom_or_residue_tables(plans_of):
    assert not find_topology_broadcasts(plans_of("protein_selection_effect"))


def test_selecting_complex_shuffles_topology_once(spark, odd_dir, capsys):
    campaign = Campaign.from_tables(spark, odd_dir)
    flagged_atoms = with_fit_groups(
        campaign.table("topology_atoms"), campaign.index_files()
    )
    plan = get_query_plan(
        select_whole_molecules(flagged_atoms, F.col("in_complex")), capsys
    )
    assert [
        operators.count("Exchange")
        for operators in get_operators_above_scans(plan, "mol_id#")
    ] == [1]


def test_group_flags_are_correct_across_bitset_word_and_page_boundaries(spark):
    atom_ids = [1, 63, 64, 4095, 4096, 4097, 10**12]
    member_ids = [63, 4096, 10**12]
    atoms = trajectories(spark, [atom(i) for i in atom_ids], [], edge=1.0).atoms
    flagged_atoms = with_fit_groups(
        atoms, make_index_file_df(spark, {4: "77", 20: " ".join(map(str, member_ids))})
    )
    actual = collect_sorted_tuples(
        flagged_atoms, "atom_id", "in_complex", "in_backbone", "is_indexed"
    )
    assert actual == [(i, i in member_ids, False, True) for i in atom_ids]


@pytest.mark.parametrize(
    "order", [np.arange(1200), np.arange(1200) * 601 % 1200], ids=["in-runs", "mixed"]
)
def test_packing_a_batch_yields_one_row_per_chunk(order):
    keys = {
        "target": ["T"] * 1200,
        "hit": np.where(order < 600, "a", "b"),
        "frame": order % 600 // 100,
    }
    batch = pa.record_batch(keys | {"atom_id": order} | dict.fromkeys(XYZ, order / 2))
    packed_rows = pa.Table.from_batches(
        stretches._pack_positions(3, [batch])
    ).to_pylist()
    actual = sorted(
        (row["hit"], row["stretch"], sorted(zip(row["atom_id"], row["z"])))
        for row in packed_rows
    )
    assert actual == [
        ("ab"[k // 2], k % 2, [(i, i / 2) for i in range(300 * k, 300 * k + 300)])
        for k in range(4)
    ]


def test_backbone_fit_shuffles_only_molecules_with_backbone_atoms(spark, monkeypatch):
    atoms = [
        (*atom(i)[:7], mol_id, *atom(i)[8:])
        for i, mol_id in enumerate([1, 1, 1, 2, 2, 3, 3], 1)
    ]
    traj = trajectories(
        spark, atoms, np.random.default_rng(0).uniform(0, 2, (5, 7, 3)), edge=2.0
    )
    reference = build_reference_structures(
        traj, make_index_file_df(spark, {4: "1 3 6 7", 20: "1 3 4 5 6 7"})
    )
    expected = [
        offsets
        for _, offsets in collect_sorted_tuples(
            fit_frames(traj, reference), "frame", "offsets"
        )
    ]
    original_map_frames = traj.map_frames
    shuffled_atoms = []
    monkeypatch.setattr(
        traj,
        "map_frames",
        lambda *args: shuffled_atoms.extend(collect_sorted_tuples(args[0], "atom_id"))
        or original_map_frames(*args),
    )

    actual = [
        offsets
        for _, offsets in collect_sorted_tuples(
            fit_frames(traj, reference, backbone_only=True), "frame", "offsets"
        )
    ]

    assert shuffled_atoms == [(1,), (2,), (3,), (6,), (7,)] and np.array(
        actual
    ) == approx(np.array(expected), abs=1e-12)


def test_centring_report_does_not_read_stored_positions(spark, odd_dir, monkeypatch):
    report_inputs = []
    monkeypatch.setattr(
        "trajmill.jobs.common.write_csv",
        lambda report, path: report_inputs.extend(report.inputFiles()),
    )
    result = centring.run(Campaign.from_tables(spark, odd_dir))
    assert report_inputs and not set(report_inputs) & set(result.rows.inputFiles())
    assert (
        result.counts["computed"] == result.rows.select(*SYSTEM).distinct().count() > 0
    )


def test_trajectory_partition_discovery_uses_fewer_tasks_than_systems(spark, tmp_path):
    sc = spark.sparkContext
    n_systems = 40 + 2 * spark.sparkContext.defaultParallelism
    columns = [
        "'T' AS target",
        "string(id) AS hit",
        "0L AS frame",
        "array(struct(id AS atom_id)) AS atoms",
    ]
    read_back = write_trajectories(
        spark.range(n_systems).selectExpr(*columns),
        "atoms",
        str(tmp_path / "positions"),
    )
    tracker = sc.statusTracker()
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key)

    [stored_df] = run_concurrently(
        spark, lambda: sc.setJobGroup("listing", "") or read_back()
    )

    assert stored_df.count() == n_systems and spark.conf.get(conf_key) == original_value
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) < n_systems


@pytest.mark.parametrize(
    ("broadcast_rows", "n_shuffles"),
    [(1_000_000, 0), (0, 1)],
    ids=["few-axes", "many-axes"],
)
def test_frames_are_shuffled_only_when_shared_axes_exceed_broadcast_limit(
    spark, odd_dir, capsys, monkeypatch, broadcast_rows, n_shuffles
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    plan = get_query_plan(
        catalog.all_queries()["target_shared_components"](spark, str(odd_dir)), capsys
    )
    assert [
        operators.count("Exchange")
        for operators in get_operators_above_scans(plan, "offsets#")
    ] == [n_shuffles]


@pytest.mark.parametrize(
    "broadcast_rows", [2, 1, 0], ids=["bit-sets", "range-per-system", "one-range"]
)
@pytest.mark.parametrize(
    ("ligand", "needed", "counts"), [("MOL", [(65,), (66,)], [(1, 0)]), ("UNK", [], [])]
)
def test_hydration_shuffles_only_ligand_and_water_positions(
    spark, monkeypatch, broadcast_rows, ligand, needed, counts
):
    atoms = [
        residue_atom(i, resname, i)
        for i, resname in enumerate(["ALA"] * 64 + ["MOL", "SOL"], 1)
    ]
    traj = trajectories(
        spark, atoms, positions_on_x_axis([2.0] * 64 + [0.1, 0.4]), edge=3.0
    )
    shuffled_atoms = []

    def spy_place_atoms(positions, *args):
        shuffled_atoms.extend(collect_sorted_tuples(positions, "atom_id"))
        return place_atoms(positions, *args)

    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("trajmill.operators.trajectories.place_atoms", spy_place_atoms)

    shells = solvent.count_hydration_shell_waters(traj, ligand)

    assert (
        collect_sorted_tuples(shells, "n_first_shell", "n_second_shell") == counts
        and shuffled_atoms == needed
    )

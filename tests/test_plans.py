"""Tests for the physical plan properties that queries need to scale on a cluster."""

import re

import pytest

from tests.support.limits import CLUSTER_LIKE_CONF, session_conf
from trajmill import skew
from trajmill.plans.energy.queries import energy_frame_deltas
from trajmill.plans.hbonds.queries import water_bridge_occupancy
from trajmill.plans.interactions.queries import (
    fingerprint_occupancy,
    interaction_fingerprint,
    ligand_hydration_series,
    native_contact_series,
)
from trajmill.plans.landscape.queries import pc_series_combine
from trajmill.plans.structure.queries import (
    backbone_torsions,
    residue_contact_map,
    superposed_positions,
    surface_area_series,
)

SUMMARIES = [
    water_bridge_occupancy,
    ligand_hydration_series,
    native_contact_series,
    backbone_torsions,
    residue_contact_map,
]


def get_query_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def get_operators_above_scans(plan: str, table: str) -> list[list[str]]:
    """Return, for each scan of the table in a printed plan, the operator names from the scan up to the root."""
    paths, stack = [], []
    for line in filter(None, plan.splitlines()):
        indent, name = re.match(r"([ :+|-]*)(\w*)", line).groups()
        stack = [(depth, op) for depth, op in stack if depth < len(indent)] + [
            (len(indent), name)
        ]
        if "FileScan" in line and table in line:
            paths.append([op for _, op in reversed(stack)])
    return paths


@pytest.mark.parametrize(
    "query", [superposed_positions, interaction_fingerprint, surface_area_series]
)
@pytest.mark.parametrize(
    "broadcast_rows", [1_000_000, 100], ids=["small-topology", "large-topology"]
)
def test_positions_are_shuffled_once_and_only_oversized_frames_twice(
    spark, odd_dir, capsys, monkeypatch, query, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    with session_conf(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_query_plan(query(spark, odd_dir), capsys)
    assert [
        operators.count("Exchange")
        for operators in get_operators_above_scans(plan, "atom_positions")
    ] == [1, 2]
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )


@pytest.mark.parametrize("query", SUMMARIES)
@pytest.mark.parametrize(
    "broadcast_rows", [1_000_000, 100], ids=["small-topology", "large-topology"]
)
def test_summaries_aggregate_positions_before_second_shuffle(
    spark, odd_dir, capsys, monkeypatch, query, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    with session_conf(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_query_plan(query(spark, odd_dir), capsys)
    _, per_frame_stage, *later_stages = " ".join(
        get_operators_above_scans(plan, "atom_positions")[0]
    ).split(" Exchange ")
    assert re.search("Window.*Aggregate", per_frame_stage) and "Window" not in " ".join(
        later_stages
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan


def test_skew_join_splits_hot_key_without_replicating_other_keys(spark, capsys):
    size_settings = [
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]
    conf = {f"spark.sql.adaptive.{setting}": "1k" for setting in size_settings}
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "IF(id < 100, id, 0) AS key"
    )
    with session_conf(spark, CLUSTER_LIKE_CONF | conf):
        joined_df = (
            skew.skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], ["id"])
            .groupBy("key")
            .sum("id", "count")
        )
        assert len(joined_df.collect()) == 100
    plan = get_query_plan(joined_df, capsys)
    assert "skew=true" in plan and "Generate" not in plan


@pytest.mark.parametrize(
    ("n_rows", "n_partitions"), [(10, None), (10**9, 1907), (10**12, 8000)]
)
def test_spread_partition_count_scales_with_input_size(
    spark, capsys, n_rows, n_partitions
):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "8000"}):
        plan = get_query_plan(skew.spread(spark.range(n_rows), "id"), capsys)
    assert (
        f", {n_partitions or 2 * spark.sparkContext.defaultParallelism}), REPARTITION"
        in plan
    )


def test_file_name_and_validity_filters_are_pushed_down(spark, odd_dir, capsys):
    assert "In(file_name, [pc1.xvg,pc2.xvg])" in get_query_plan(
        pc_series_combine(spark, odd_dir), capsys, "formatted"
    )
    assert "Not(EqualTo(term,TOTAL))" in get_query_plan(
        energy_frame_deltas(spark, odd_dir), capsys, "formatted"
    )


def test_frame_count_reads_only_key_columns(spark, odd_dir, capsys):
    plan = get_query_plan(fingerprint_occupancy(spark, odd_dir), capsys, "formatted")
    assert (
        "ReadSchema: struct<target:string,hit:string,frame:bigint>" in plan
        and "time_ps" not in plan
    )

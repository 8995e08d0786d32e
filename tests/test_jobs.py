"""Test job output files and rerun behaviour."""

import csv
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tests.support.tables import SqlResults, assert_same_rows
from trajmill.campaign import Campaign
from trajmill.jobs import (
    ingest,
    overview,
)
from trajmill.keys import BOX, FRAME, SYSTEM, XYZ
from trajmill.operators import trajectories
from trajmill.plans.structure.queries import superposed_positions


def read_csv(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def read_system_files(folder: Path) -> dict[Path, bytes]:
    paths = [path for path in folder.glob("*/*/*") if "_tables" not in path.parts]
    return {path.relative_to(folder): path.read_bytes() for path in paths}


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def sql(odd_dir):
    return SqlResults(odd_dir)


def test_ingest_deduplicates_positions_and_is_idempotent(spark, odd_dir, sql, tmp_path):
    campaign = Campaign.from_tables(spark, odd_dir, output=str(tmp_path))
    ingest.ingest_trajectories(campaign)
    ingest.ingest_trajectories(campaign)
    columns = [*FRAME, "atom_id", *XYZ, "time_ps", *BOX]
    accepted = (
        spark.read.parquet(str(tmp_path / "Ingest/positions"))
        .select(*columns)
        .toArrow()
    )
    rejected = pd.read_parquet(tmp_path / "Ingest/rejected_positions")
    assert_same_rows(accepted, sql.arrow("sound_positions").select(columns))
    assert len(accepted) + len(rejected) == len(
        sql["atom_positions"].drop_duplicates([*FRAME, "atom_id"])
    )
    expected_reasons = {
        "no_topology",
        "no_header",
        "bad_header",
        "incomplete",
        "unknown_atom",
        "not_finite",
    }
    assert set(rejected["reason"]) == expected_reasons


def test_energy_upsert_is_idempotent_across_batch_counts(spark, odd_dir, sql, tmp_path):
    campaign = Campaign.from_tables(spark, odd_dir, output=str(tmp_path))
    ingest.load_energy_terms(campaign, n_batches=1)
    assert_same_rows(
        ingest.load_energy_terms(campaign, n_batches=2).toArrow(),
        sql.arrow("energy_terms_upsert"),
    )
    distinct_rows = sql["energy_terms"].drop_duplicates()
    is_valid = np.isfinite(distinct_rows["energy"]) & (
        distinct_rows["component"] != "Complex"
    )
    rejected = (
        ingest.EnergyStore(spark, str(tmp_path / "Ingest")).rejected.read().toPandas()
    )
    assert len(rejected) == (~is_valid).sum()
    assert set(rejected["reason"]) == {
        "unknown_component",
        "missing_energy",
        "energy_not_finite",
    }


def test_scorecard_is_written_only_when_non_empty(spark, odd_dir, sql, tmp_path):
    path = tmp_path / overview.SCORECARD_FILE
    overview.write_scorecard(
        Campaign.from_tables(spark, odd_dir, output=str(tmp_path), targets=[])
    )
    assert not path.exists()
    overview.write_scorecard(Campaign.from_tables(spark, odd_dir, output=str(tmp_path)))
    header, *rows = read_csv(path)
    expected = sql["hit_scorecard"].sort_values(SYSTEM)
    assert header == list(expected.columns)
    assert [[*row[:2], int(row[-1])] for row in rows] == expected[
        [*SYSTEM, "n_results"]
    ].values.tolist()


def test_quarantined_line_counts_match_reports(spark, odd_dir, sql, tmp_path):
    campaign = Campaign.from_tables(spark, odd_dir, output=str(tmp_path))
    ingest.salvage_series(campaign)
    ingest.audit_decompositions(campaign)
    row_counts = {
        path.name: len(pd.read_parquet(path))
        for path in (tmp_path / "Ingest").iterdir()
    }
    assert row_counts == {
        "series_points": sql["xvg_series_salvage"]["n_points"].sum(),
        "rejected_series_lines": sql["xvg_series_salvage"]["n_bad"].sum(),
        "rejected_decomposition_lines": sql["decomp_file_audit"]["n_bad_lines"].sum(),
    }

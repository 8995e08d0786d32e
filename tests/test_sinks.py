"""Tests for atomic file writes, intermediate tables and the shared scratch directory."""

import csv
from types import SimpleNamespace

import pytest
from trajmill import scratch, storage
from trajmill.session import run_concurrently

SCHEMA = "target string, hit string, n int, text string"


def test_failed_write_keeps_existing_file_and_leaves_no_temp_file(tmp_path):
    path = tmp_path / "result"
    storage.write_text(str(path), "old")
    with pytest.raises(InterruptedError), storage.atomic_output(
        *storage.resolve_filesystem(str(path))
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert [(entry, entry.read_text()) for entry in tmp_path.iterdir()] == [
        (path, "old")
    ]


def test_working_scope_deletes_unreferenced_intermediate_tables(spark):
    with scratch.working_scope() as retained_dfs:
        (intermediate_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        retained_dfs.append(
            scratch.materialize(intermediate_df.filter("id > 0")).filter("id < 2")
        )
    assert (
        not any(map(storage.exists, intermediate_df.inputFiles()))
        and retained_dfs[0].count() == 1
    )


def test_intermediate_tables_are_written_to_configured_checkpoint_dir(spark):
    _, checkpoint_dir = storage.resolve_filesystem(
        spark.conf.get("spark.checkpoint.dir")
    )
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        storage.resolve_filesystem(path)[1].startswith(checkpoint_dir)
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "k8s://https://head:443"]
)
def test_cluster_never_falls_back_to_local_scratch_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=fake_context))

"""Live tables built from file streams: series points, strongest residues and the queue of ready analyses."""

import dataclasses
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.keys import FILE, SYSTEM
from trajmill.layout import REQUIRED_FILES
from trajmill.operators.inventory import is_input, is_system_folder
from trajmill.operators.residue_energy import strongest_residues
from trajmill.sinks.change_tables import UpsertTable
from trajmill.sources.decomposition import residue_energies
from trajmill.sources.xvg import parse_points
from trajmill.streaming.live_table import LiveTable
from trajmill.streaming.state import without_local_copies

SUMMARY_SCHEMA = "target string, hit string, modified_at timestamp, strongest_residue string, energy double, std_error double"
QUEUE_SCHEMA = "target string, hit string, job string, ready_at timestamp"


def series_points(xvg_files: DataFrame, folder: str) -> LiveTable:
    """Append the points of each new file version exactly once. State stores version keys, not file contents."""
    version_keys = [*FILE, "modified_at"]
    points = parse_points(
        without_local_copies(xvg_files, version_keys).dropDuplicates(version_keys),
        version_keys,
    )
    path = f"{folder}/points"
    writer = points.writeStream.format("parquet").option("path", path)
    return LiveTable(
        folder,
        writer,
        lambda: xvg_files.sparkSession.read.schema(points.schema).parquet(path),
    )


def build_strongest_residue_table(
    decomp_files: DataFrame, folder: str, n_buckets: int, ligand_name: str
) -> LiveTable:
    """Build a live table of each system's strongest residue, taken from its latest decomposition file.

    A version with no residues is stored as a tombstone row with null values. This removes the system from
    the summary and prevents a late-arriving older version from restoring it.
    """
    spark = decomp_files.sparkSession
    summary_table = UpsertTable(
        spark,
        f"{folder}/summary",
        SUMMARY_SCHEMA,
        SYSTEM,
        "modified_at",
        n_buckets=n_buckets,
    )

    def summarize_batch(batch: DataFrame) -> DataFrame:
        latest_versions = batch.groupBy(*SYSTEM).agg(
            F.max("modified_at").alias("modified_at")
        )
        return latest_versions.join(
            strongest_residues(residue_energies(batch, ligand_name)), SYSTEM, "left"
        )

    live_table = LiveTable.from_updates(
        decomp_files, folder, summary_table, summarize_batch
    )
    return dataclasses.replace(
        live_table, read=lambda: summary_table.read().filter(F.isnotnull("energy"))
    )


def work_queue(entries: DataFrame, folder: str, n_buckets: int) -> LiveTable:
    """Build a live table with one row per system and analysis whose required files have all arrived.

    ``entries`` is a stream from :func:`trajmill.sources.folder_tree.select_system_entries`. State stores one row
    per system with the time each required file was first seen; ``ready_at`` is the latest of these times.
    """

    def build_job_status(job: str) -> Column:
        first_seen = [
            F.min(F.when(is_input(name), F.col("modified_at")))
            for name in REQUIRED_FILES[job]
        ]
        is_ready = reduce(
            and_, map(F.isnotnull, first_seen), F.bool_or(is_system_folder())
        )
        return F.struct(
            F.lit(job).alias("job"),
            F.when(is_ready, F.greatest(*first_seen)).alias("ready_at"),
        )

    ready_jobs = (
        entries.filter(F.isnull("area"))
        .groupBy(*SYSTEM)
        .agg(F.array(*map(build_job_status, REQUIRED_FILES)).alias("jobs"))
        .select(*SYSTEM, F.inline("jobs"))
        .filter(F.isnotnull("ready_at"))
    )
    queue_table = UpsertTable(
        entries.sparkSession,
        f"{folder}/queue",
        QUEUE_SCHEMA,
        [*SYSTEM, "job"],
        n_buckets=n_buckets,
    )
    return LiveTable.from_updates(ready_jobs, folder, queue_table)

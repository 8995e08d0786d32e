"""Inventory of a campaign folder: its systems, their inputs and the status of each analysis.

All functions build on :func:`trajmill.sources.folder_tree.select_system_entries`. A listing may contain
duplicate paths from repeated scans.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.keys import FILE, SYSTEM
from trajmill.layout import (
    MARKER_FILES,
    REQUIRED_FILES,
    RESULT_FOLDERS,
    STRUCTURE_FILES,
    name_matches,
)
from trajmill.scratch import materialize
from trajmill.skew import skew_join
from trajmill.sources.solver_logs import decode_lines

STATES = ["finished", "blocked", "failed", "waiting"]


def is_system_folder() -> Column:
    """Return whether the entry is a system's own ``<target>/<hit>`` folder."""
    return F.isnull("area") & F.isnull("file_name")


def is_input(pattern: str) -> Column:
    """Return whether the entry is an input file whose name matches ``pattern``."""
    return F.isnull("area") & name_matches(F.col("file_name"), pattern)


def discover_systems(entries: DataFrame) -> DataFrame:
    """Return one row per system folder with the count, total size and last modified time of its top-level files."""
    unique_paths = (
        entries.filter(F.isnull("area"))
        .groupBy(*FILE)
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    is_file = F.isnotnull("file_name")
    systems = unique_paths.groupBy(*SYSTEM).agg(
        F.bool_or(~is_file).alias("is_system"),
        F.count("file_name").alias("n_files"),
        F.coalesce(F.sum(F.when(is_file, F.col("size_bytes"))), F.lit(0)).alias(
            "total_bytes"
        ),
        _max_modified_at(is_file).alias("last_modified"),
    )
    return systems.filter("is_system").drop("is_system")


def job_states(entries: DataFrame, jobs: Iterable[str]) -> DataFrame:
    """Return one row per system and analysis (``job``), using a single aggregation of the listing.

    Input columns: ``ready``, the ``missing`` file names, the selected ``structure_file``, and the ``newest_input``
    with its timestamp ``input_at``. Result columns: the marker file's timestamp ``result_at`` and whether the
    result folder exists (``attempted``). ``state`` is the overall status, one of ``STATES``.
    """
    systems = entries.groupBy(*SYSTEM).agg(
        F.bool_or(is_system_folder()).alias("is_system"),
        F.array(*map(_summarize_job, jobs)).alias("jobs"),
    )
    state = (
        F.when(F.isnotnull("result_at"), "finished")
        .when(~F.col("ready"), "blocked")
        .when(F.col("attempted"), "failed")
        .otherwise("waiting")
    )
    return (
        systems.filter("is_system")
        .select(*SYSTEM, F.inline("jobs"))
        .withColumn("ready", F.col("missing") == "")
        .withColumn("state", state)
    )


def filter_pending_jobs(states: DataFrame) -> DataFrame:
    """Return the :func:`job_states` rows that have no marker file."""
    return states.filter(F.col("state") != "finished")


def count_job_states(states: DataFrame, targets: list[str]) -> DataFrame:
    """Count systems per state for every target and resumable analysis, with zeros for targets without systems."""
    targets_df = states.sparkSession.tvf.explode(
        F.lit(targets).cast("array<string>")
    ).toDF("target")
    target_jobs = targets_df.withColumn("job", F.explode(F.lit(list(MARKER_FILES))))
    counts = states.groupBy("target", "job").agg(
        F.count("*").alias("n_found"),
        *[F.count_if(F.col("state") == state).alias(f"n_{state}") for state in STATES],
    )
    return target_jobs.join(counts, ["target", "job"], "left").fillna(0)


def find_stale_results(states: DataFrame) -> DataFrame:
    """Return finished results that are older than at least one of their inputs."""
    stale = states.filter(F.col("input_at") > F.col("result_at"))
    return stale.select(*SYSTEM, "job", "result_at", "newest_input", "input_at")


def get_last_log_messages(states: DataFrame, solver_logs: DataFrame) -> DataFrame:
    """Return the count of non-empty log lines and the last such line for each run that started but did not finish."""
    run_keys = [*SYSTEM, "job"]
    failed_runs = materialize(
        filter_pending_jobs(states).filter("attempted").select(*run_keys)
    )
    sort_key = F.when(F.col("message") != "", F.struct("logged_at", "log_id"))
    last_messages = (
        decode_lines(
            skew_join(solver_logs, failed_runs, run_keys, ["log_id"], "left_semi")
        )
        .withColumn("moment", sort_key)
        .groupBy(*run_keys)
        .agg(
            F.count("moment").alias("n_lines"),
            F.max("moment.logged_at").alias("last_logged_at"),
            F.max_by("message", "moment").alias("last_message"),
        )
    )
    return failed_runs.join(last_messages, run_keys, "left").fillna(0, ["n_lines"])


def _max_modified_at(condition: Column) -> Column:
    return F.max(F.when(condition, F.col("modified_at")))


def _summarize_job(job: str) -> Column:
    """Aggregate a system's entries into a struct with the input and result status of one analysis."""
    input_times = {
        name: _max_modified_at(is_input(name)) for name in REQUIRED_FILES[job]
    }
    input_at = F.greatest(*input_times.values())
    is_structure = is_input(STRUCTURE_FILES) & F.lit(STRUCTURE_FILES in input_times)
    is_result = F.col("area").eqNullSafe(RESULT_FOLDERS[job])
    return F.struct(
        F.lit(job).alias("job"),
        F.concat_ws(
            ",", *[F.when(mtime.isNull(), name) for name, mtime in input_times.items()]
        ).alias("missing"),
        F.min(F.when(is_structure, F.col("file_name"))).alias("structure_file"),
        F.least(
            *[F.when(mtime == input_at, name) for name, mtime in input_times.items()]
        ).alias("newest_input"),
        input_at.alias("input_at"),
        _max_modified_at(
            is_result & (F.col("file_name") == MARKER_FILES.get(job))
        ).alias("result_at"),
        F.bool_or(is_result & F.isnull("file_name")).alias("attempted"),
    )

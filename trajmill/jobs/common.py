"""Shared helpers for analysis jobs: output paths, status reports, charts and resuming interrupted runs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill import storage
from trajmill.campaign import Campaign
from trajmill.keys import SYSTEM
from trajmill.layout import MARKER_FILES, RESULT_FOLDERS
from trajmill.scratch import materialize, working_scope
from trajmill.session import run_concurrently
from trajmill.sinks.change_tables import SystemTable
from trajmill.sinks.datasets import write_csv
from trajmill.sinks.images import png_pages
from trajmill.sinks.named_files import (
    SystemFiles,
    binary_file,
    file_exists,
    system_path,
)

log = logging.getLogger(__name__)

OUTCOMES = ["computed", "skipped", "blocked", "failed"]


@dataclass(frozen=True)
class JobResult:
    """A job's persisted result ``rows``, its system ``counts`` (total and per outcome) and optional ``charts``."""

    rows: DataFrame
    counts: dict[str, int]
    charts: DataFrame | None = None


def job(
    run: Callable[..., JobResult | DataFrame],
) -> Callable[..., JobResult | DataFrame]:
    """Decorate a job so that intermediate tables its result does not depend on are deleted on exit."""

    @wraps(run)
    def wrapper(campaign: Campaign, *args) -> JobResult | DataFrame:
        with working_scope() as retained_dfs:
            result = run(campaign.view(), *args)
            result_dfs = (
                [result.rows, result.charts]
                if isinstance(result, JobResult)
                else [result]
            )
            retained_dfs += [df for df in result_dfs if df is not None]
        return result

    return wrapper


def get_job_folder(campaign: Campaign, job_name: str) -> str:
    """Return the job's output folder."""
    return f"{campaign.output}/{RESULT_FOLDERS[job_name]}"


def get_job_file_writer(campaign: Campaign, job_name: str) -> SystemFiles:
    """Return a writer for the job's per-system output files."""
    return SystemFiles(campaign.spark, get_job_folder(campaign, job_name))


def get_table_path(
    campaign: Campaign, job_name: str, table_name: str = "results"
) -> str:
    """Return the path of a job-level table that covers all systems."""
    return f"{get_job_folder(campaign, job_name)}/_tables/{table_name}"


def hit_file_name(*name_parts: Column | str) -> Column:
    """Build a file name prefixed with the hit name."""
    return F.concat("hit", *map(F.lit, name_parts))


def build_chart_files(charts_df: DataFrame) -> DataFrame:
    """Build a PNG file record for each chart, named after the chart and located in its system's folder."""
    return binary_file(
        png_pages(charts_df, [*SYSTEM, "chart"]),
        system_path(F.col("chart")),
        F.col("png"),
    )


def finalize_job(
    campaign: Campaign,
    job_name: str,
    states_df: DataFrame,
    file_writer: SystemFiles,
    result_df: DataFrame,
    charts_df: DataFrame | None = None,
    **extra_counts: int,
) -> JobResult:
    """Write each system's outcome to the job's ``report`` table and return the results, excluding failed systems.

    A system is 'computed' if it has rows in ``result_df``, 'skipped' if the campaign already had its result, and
    'blocked' if it lacks inputs (listed in ``missing``). It is 'failed', with a ``reason``, if ``file_writer``
    recorded a failure or its inputs produced no rows.
    """
    outcome = (
        F.when(F.isnotnull("reason"), "failed")
        .when(F.col("has_rows"), "computed")
        .when(F.col("state") == "finished", "skipped")
        .when(F.col("state") == "blocked", "blocked")
        .otherwise("failed")
    )
    reason = F.when(
        outcome == "failed", F.coalesce("reason", F.lit("its inputs gave no result"))
    ).alias("reason")
    computed_df = result_df.select(*SYSTEM, F.lit(True).alias("has_rows")).distinct()
    outcomes_df = file_writer.with_reasons(states_df.join(computed_df, SYSTEM, "left"))
    outcomes_df = outcomes_df.select(
        *SYSTEM, outcome.alias("outcome"), "missing", reason
    )
    count_rows, _ = run_concurrently(
        campaign.spark,
        outcomes_df.groupBy("outcome").count().collect,
        partial(write_csv, outcomes_df, get_table_path(campaign, job_name, "report")),
    )
    counts = (
        {"found": sum(n for _, n in count_rows)}
        | dict.fromkeys(OUTCOMES, 0)
        | dict(count_rows)
        | extra_counts
    )
    log.info("%s: %s", job_name, counts)
    return JobResult(
        file_writer.unfailed(result_df),
        counts,
        None if charts_df is None else file_writer.unfailed(charts_df),
    )


def compute_pending(
    campaign: Campaign,
    job_name: str,
    states_df: DataFrame,
    file_writer: SystemFiles,
    schema: str,
    compute: Callable[[Campaign, SystemTable, SystemFiles], DataFrame],
    build_markers: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Process the ready systems that do not have a marker file yet.

    Returns the rows of all systems this job has completed in this or a previous run (the same rows as an
    uninterrupted run) and the number of systems completed in this run.

    For each batch (wave) of systems, ``compute`` writes the auxiliary files, upserts its rows into the results
    table and returns them. Marker files are written last, and only for systems that did not fail, so a marker
    guarantees complete output. Systems without one are reprocessed, and each step overwrites any partial output.
    """
    results_table = SystemTable(
        campaign.spark, get_table_path(campaign, job_name), schema
    )
    result_dfs, n_new = [], 0
    pending_df = states_df
    if storage.exists(file_writer.folder):
        has_marker = file_exists(
            file_writer.folder, system_path(MARKER_FILES[job_name])
        )
        marker_status_df = materialize(states_df.withColumn("has_marker", has_marker))
        result_dfs.append(
            results_table.read(marker_status_df.filter("has_marker").select(*SYSTEM))
        )
        pending_df = marker_status_df.filter(~F.col("has_marker"))
    pending_df = pending_df.filter(F.col("ready") & (F.col("state") != "finished"))

    n_batches = campaign.settings.waves
    for batch_id in range(n_batches):
        batch_df = pending_df.filter(
            F.pmod(F.xxhash64(*SYSTEM), F.lit(n_batches)) == batch_id
        )
        if n_systems := batch_df.count():
            with working_scope() as retained_dfs:
                result_dfs.append(
                    file_writer.unfailed(
                        compute(
                            campaign.only(batch_df, n_systems),
                            results_table,
                            file_writer,
                        )
                    )
                )
                n_new += file_writer.write(build_markers(result_dfs[-1]))
                retained_dfs.append(result_dfs[-1])
            log.info(
                "%s: %d new systems finished after wave %d of %d",
                job_name,
                n_new,
                batch_id + 1,
                n_batches,
            )
    return (
        reduce(DataFrame.unionByName, result_dfs)
        if result_dfs
        else results_table.read().limit(0)
    ), n_new

"""Inventory and status queries on the campaign directory and the solver logs."""

from pyspark.sql import DataFrame, SparkSession

from trajmill.campaign import Campaign
from trajmill.keys import SYSTEM
from trajmill.layout import MARKER_FILES, REQUIRED_FILES
from trajmill.operators import inventory
from trajmill.sources.solver_logs import decode_lines


def system_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of the hit directories under the configured targets, with file count, size and age."""
    return inventory.discover_systems(Campaign.from_tables(spark, data_dir).entries())


def system_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input readiness, missing input files and the structure file for each system and analysis."""
    states = Campaign.from_tables(spark, data_dir).job_states(*REQUIRED_FILES)
    return states.select(*SYSTEM, "job", "ready", "missing", "structure_file")


def pending_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restart plan: each system's unfinished resumable analyses and whether they were attempted."""
    states = Campaign.from_tables(spark, data_dir).job_states(*MARKER_FILES)
    return inventory.filter_pending_jobs(states).select(*SYSTEM, "job", "attempted")


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discovered, finished, blocked, failed and waiting systems per target and resumable analysis."""
    campaign = Campaign.from_tables(spark, data_dir)
    return inventory.count_job_states(
        campaign.job_states(*MARKER_FILES), campaign.targets
    )


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished results that are older than one of their inputs and that a restart would incorrectly skip."""
    return inventory.find_stale_results(
        Campaign.from_tables(spark, data_dir).job_states(*MARKER_FILES)
    )


def solver_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each solver log line as decoded text, with its source encoding."""
    return decode_lines(Campaign.from_tables(spark, data_dir).table("solver_logs"))


def failed_run_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last solver log message of each run that started but did not finish, for triage."""
    campaign = Campaign.from_tables(spark, data_dir)
    return inventory.get_last_log_messages(
        campaign.job_states(*MARKER_FILES), campaign.table("solver_logs")
    )

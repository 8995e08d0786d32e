"""Ingestion jobs that validate raw inputs, store valid records and quarantine the rest with a rejection reason.

Each job writes Parquet tables under ``<output>/Ingest/`` and returns either a report or the stored rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajmill.campaign import Campaign
from trajmill.keys import FRAME, SYSTEM
from trajmill.operators.binding_energy import rejection_reason
from trajmill.session import run_concurrently
from trajmill.sinks.change_tables import UpsertTable
from trajmill.sinks.datasets import write_table, write_trajectories
from trajmill.sources import decomposition, xvg
from trajmill.sources.schemas import SCHEMAS

FOLDER = "Ingest"


def ingest_trajectories(campaign: Campaign) -> DataFrame:
    """Store the sound frames in ``positions`` and all else in ``rejected_positions``; return each frame's status."""
    trajectories = campaign.trajectories
    run_concurrently(
        campaign.spark,
        partial(
            write_trajectories,
            trajectories.accepted_positions(),
            "atoms",
            _get_table_path(campaign, "positions"),
        ),
        partial(
            write_table,
            trajectories.rejected_positions(),
            _get_table_path(campaign, "rejected_positions"),
        ),
    )
    return trajectories.status().select(*FRAME, "status", "n_good", "n_rejected")


def salvage_series(campaign: Campaign) -> DataFrame:
    """Write points to ``series_points`` and malformed lines to ``rejected_series_lines``; return a per-file report."""
    files_df = campaign.table("xvg_files")
    points_df, rejected_df = xvg.salvage_series(files_df)
    written_dfs = run_concurrently(
        campaign.spark,
        partial(write_table, points_df, _get_table_path(campaign, "series_points")),
        partial(
            write_table, rejected_df, _get_table_path(campaign, "rejected_series_lines")
        ),
    )
    return xvg.build_salvage_report(files_df, *written_dfs)


def audit_decompositions(campaign: Campaign) -> DataFrame:
    """Write lines dropped by the parser to ``rejected_decomposition_lines``; return each system's audit result."""
    files_df = campaign.table("decomp_files")
    lines_df = decomposition.binding_section_lines(
        files_df, campaign.settings.ligand_name
    )
    rejected_df = lines_df.filter(F.col("kind") == "bad").select(
        *SYSTEM, "line_no", "line"
    )
    write_table(rejected_df, _get_table_path(campaign, "rejected_decomposition_lines"))
    return decomposition.audit(files_df, lines_df)


def load_energy_terms(campaign: Campaign, n_batches: int = 3) -> DataFrame:
    """Load all energy terms into the :class:`EnergyStore` in ``n_batches`` batches and return the stored energies."""
    store = EnergyStore(campaign.spark, f"{campaign.output}/{FOLDER}")
    terms_df = campaign.table("energy_terms")
    hash_bucket = F.pmod(F.xxhash64(*SYSTEM, "computed_at"), F.lit(n_batches))
    for batch_id in range(n_batches):
        store.load(terms_df.filter(hash_bucket == batch_id))
    return store.energies.read()


class EnergyStore:
    """Stores the latest valid energy per frame, component and term, along with the rejected rows.

    Loads are idempotent and order-independent, so an interrupted run can recover by reloading the last batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = SCHEMAS["energy_terms"]
        self._key = [*FRAME, "component", "term"]
        self.energies = UpsertTable(
            spark, f"{folder}/energies", schema, self._key, version="computed_at"
        )
        self.rejected = UpsertTable(
            spark,
            f"{folder}/rejected_energies",
            f"{schema}, reason string",
            [*self._key, "computed_at"],
        )

    def load(self, batch_df: DataFrame) -> None:
        """Upsert the latest valid value per key, updating existing keys only if newer, and quarantine invalid rows."""
        validated_df = batch_df.withColumn("reason", rejection_reason())
        latest_df = (
            validated_df.filter(F.isnull("reason"))
            .groupBy(*self._key)
            .agg(
                F.max_by("energy", "computed_at").alias("energy"),
                F.max("computed_at").alias("computed_at"),
            )
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(self.energies.apply, latest_df),
            partial(
                self.rejected.apply,
                validated_df.filter(F.isnotnull("reason")).distinct(),
            ),
        )


def _get_table_path(campaign: Campaign, table_name: str) -> str:
    return f"{campaign.output}/{FOLDER}/{table_name}"

"""Run the jobs in :mod:`trajmill.jobs` with default settings. Each job module documents its output files."""

from pyspark.sql import DataFrame, SparkSession

from trajmill import storage
from trajmill.campaign import Campaign
from trajmill.jobs import (
    centring,
    overview,
)
from trajmill.scratch import new_folder
from trajmill.settings import Settings


def trajectory_centring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every atom of every valid frame, with molecules made whole and wrapped around the box-centred protein."""
    return centring.run(Campaign.from_tables(spark, data_dir)).rows


def hit_shortlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto-rank each target's hits by binding energy, hydrogen bonds and rigidity, and write the first tier as CSV."""
    return overview.write_shortlist(Campaign.from_tables(spark, data_dir))


def hit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one comparison row per system: energy, strongest residue, main contact, hydrogen bonds and flexibility."""
    return overview.write_scorecard(Campaign.from_tables(spark, data_dir))


def system_chart_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render SVG charts per system: occupancy and energy bars, hydrogen-bond and fluctuation curves, and the landscape."""
    return overview.draw_charts(Campaign.from_tables(spark, data_dir))

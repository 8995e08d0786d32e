"""Receptor-ligand hydrogen bonds: donor and acceptor within 0.35 nm, and the hydrogen within 30 degrees of their axis."""

from pyspark.sql import DataFrame, SparkSession

from trajmill.campaign import Campaign
from trajmill.layout import HBOND_COUNT_FILE
from trajmill.operators import series, solvent
from trajmill.sources.xvg import read_finite_series


def water_bridge_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a single water molecule bridges each residue to the ligand, which direct bonds do not capture."""
    campaign = Campaign.from_tables(spark, data_dir)
    return solvent.find_water_bridges(
        campaign.trajectories, campaign.settings.ligand_name
    )


def hbond_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize binding stability for each stored count series: its statistics and longest interval without a bond."""
    return series.summarize_counts(_load_hbond_counts(spark, data_dir))


def hbond_series_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored count with the rolling mean, minimum and maximum over a window of 0.5 ns on either side."""
    return series.compute_rolling_stats(
        _load_hbond_counts(spark, data_dir)
    ).withColumnsRenamed({"x": "time_ns", "y": "n_hbonds"})


def _load_hbond_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    xvg_files = Campaign.from_tables(spark, data_dir).table("xvg_files")
    return read_finite_series(xvg_files, HBOND_COUNT_FILE).drop("file_name")

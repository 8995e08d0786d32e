"""Binding energy queries. Energies are in kcal/mol; lower values mean stronger binding."""

from pyspark.sql import DataFrame, SparkSession

from trajmill.campaign import Campaign
from trajmill.jobs import ingest
from trajmill.operators import binding_energy
from trajmill.operators.bootstrap import compute_bootstrap_intervals


def energy_terms_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into a stored table, keeping the latest valid energy per frame, component and term."""
    return ingest.load_energy_terms(Campaign.from_tables(spark, data_dir))


def energy_frame_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complex minus receptor minus ligand for each term of each complete frame, along with their 'TOTAL'."""
    return binding_energy.compute_frame_deltas(
        Campaign.from_tables(spark, data_dir).table("energy_terms")
    )


def binding_energy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and standard error per system and energy term, including unfinished runs."""
    return binding_energy.compute_term_statistics(energy_frame_deltas(spark, data_dir))


def hit_energy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each configured target's hits by mean binding energy, and report each hit's difference from the best."""
    campaign = Campaign.from_tables(spark, data_dir)
    totals = binding_energy.frame_totals(
        campaign.in_scope(campaign.table("energy_terms"))
    )
    return binding_energy.rank_hits(binding_energy.compute_mean_energies(totals))


def ligand_efficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each configured target's hits by binding energy per heavy atom, to normalize for ligand size."""
    campaign = Campaign.from_tables(spark, data_dir).scoped()
    means = binding_energy.compute_mean_energies(
        binding_energy.frame_totals(campaign.table("energy_terms"))
    )
    return binding_energy.rank_by_efficiency(
        means, campaign.table("topology_atoms"), campaign.settings.ligand_name
    )


def dual_target_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hit's selectivity and dual binding strength for every pair of targets it was run on."""
    return binding_energy.compare_targets(
        binding_energy.compute_mean_energies(_load_frame_totals(spark, data_dir))
    )


def binding_energy_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward and reverse running means of the binding energy, which agree once the estimate has converged."""
    return binding_energy.compute_convergence(_load_frame_totals(spark, data_dir))


def binding_energy_equilibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of initial frames to discard as equilibration in each run, and the mean energy of the rest."""
    return binding_energy.detect_equilibration(_load_frame_totals(spark, data_dir))


def binding_energy_block_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate errors that account for correlated frames, using block averaging with increasing block sizes."""
    return binding_energy.compute_block_errors(_load_frame_totals(spark, data_dir))


def binding_energy_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a reproducible bootstrap error and 95% confidence interval for each system's mean binding energy."""
    return compute_bootstrap_intervals(_load_frame_totals(spark, data_dir))


def binding_entropy_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's binding free energy: mean energy plus an entropy term from interaction energy fluctuations."""
    temperature = Campaign.from_tables(spark, data_dir).settings.temperature
    return binding_energy.compute_entropy_corrections(
        energy_frame_deltas(spark, data_dir), temperature
    )


def approx_energy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of per-frame binding energy per target and term, using sketches."""
    return binding_energy.approx_quantiles(energy_frame_deltas(spark, data_dir))


def _load_frame_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding_energy.frame_totals(
        Campaign.from_tables(spark, data_dir).table("energy_terms")
    )

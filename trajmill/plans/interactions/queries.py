"""Queries that compute contacts from coordinates and analyse the stored interaction fingerprints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trajmill.campaign import Campaign
from trajmill.functions.chemistry import MODIFIED_RESIDUES
from trajmill.jobs import models
from trajmill.keys import SYSTEM
from trajmill.operators import (
    binding_modes,
    contact_maps,
    contacts,
    occupancy,
    similarity,
    solvent,
)
from trajmill.operators.binding_energy import frame_totals, compute_mean_energies
from trajmill.operators.selections import compare_selections


def ligand_protein_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ligand-protein atom pairs within 0.45 nm per valid frame, under periodic boundary conditions."""
    campaign = Campaign.from_tables(spark, data_dir)
    return contacts.find_ligand_contacts(
        campaign.trajectories, campaign.settings.ligand_name
    )


def interaction_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ligand-residue interactions in each valid frame, classified by the interaction rules table."""
    campaign = Campaign.from_tables(spark, data_dir)
    rules = campaign.table("interaction_rules")
    return contacts.interaction_fingerprint(
        campaign.trajectories, rules, campaign.settings.ligand_name
    )


def protein_selection_effect(
    spark: SparkSession, data_dir: str, added_names: Sequence[str] = MODIFIED_RESIDUES
) -> DataFrame:
    """Report the added residues, shifted structure labels and contacts when modified residues count as protein."""
    campaign = Campaign.from_tables(spark, data_dir)
    base_names = campaign.settings.protein_names
    ligand_name = campaign.settings.ligand_name
    extended_names = [*base_names, *added_names]
    rules = campaign.table("interaction_rules")
    contact_counts = contacts.count_residue_contact_frames(
        campaign.trajectories, rules, ligand_name, extended_names
    )
    return compare_selections(
        campaign.paired_residues(base_names),
        campaign.paired_residues(extended_names),
        contact_counts,
    )


def ligand_escape_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of each trajectory in which the ligand has no contact with the protein."""
    campaign = Campaign.from_tables(spark, data_dir)
    return contacts.find_escape_episodes(
        campaign.trajectories, campaign.settings.ligand_name
    )


def native_contact_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of the initial pose's contacts retained per frame, to detect drift of a bound ligand."""
    campaign = Campaign.from_tables(spark, data_dir)
    return contact_maps.compute_native_contacts(
        campaign.trajectories, campaign.settings.ligand_name
    )


def ligand_hydration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pocket hydration by counting waters within 0.34 nm and at 0.34-0.5 nm of the ligand per frame."""
    campaign = Campaign.from_tables(spark, data_dir)
    return solvent.count_hydration_shell_waters(
        campaign.trajectories, campaign.settings.ligand_name
    )


def fingerprint_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of all of a system's frames in which each stored ligand-residue interaction occurs."""
    return occupancy.compute_occupancies(
        *_load_fingerprint_tables(Campaign.from_tables(spark, data_dir))
    )


def occupancy_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy per residue, in structure numbering, pivoted by interaction type."""
    return occupancy.build_occupancy_matrix(
        _load_renumbered_occupancies(Campaign.from_tables(spark, data_dir))
    )


def occupancy_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked bar segments (start, height and colour) for each system's ten most contacted residues."""
    top_contacts = _load_top_contacts(spark, data_dir)
    return top_contacts.select(
        *SYSTEM,
        *occupancy.FEATURE_COLUMNS,
        "residue_rank",
        "occupancy",
        "bar_start",
        "colour"
    )


def target_consensus_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per target and interaction, the number of hits in which it is persistent and its mean occupancy."""
    campaign = Campaign.from_tables(spark, data_dir)
    return occupancy.compute_consensus(
        _load_renumbered_occupancies(campaign), campaign.settings.occupancy_threshold
    )


def interaction_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of a system's persistent interactions to detect co-occurrence or mutual exclusion."""
    campaign = Campaign.from_tables(spark, data_dir)
    return occupancy.compute_cooccurrence(
        *_load_fingerprint_tables(campaign), campaign.settings.occupancy_threshold
    )


def binding_mode_energies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frame fraction and binding energy of each set of residues the ligand contacts simultaneously."""
    campaign = Campaign.from_tables(spark, data_dir)
    return binding_modes.compute_mode_energies(
        *_load_fingerprint_tables(campaign),
        frame_totals(campaign.table("energy_terms"))
    )


def contact_residence_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration of contact episodes per residue, to distinguish stable from transient contacts."""
    return binding_modes.compute_residence_times(
        *_load_fingerprint_tables(Campaign.from_tables(spark, data_dir))
    )


def approx_binding_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct interaction patterns per target, to assess sampling convergence."""
    return binding_modes.estimate_daily_pattern_counts(
        *_load_fingerprint_tables(Campaign.from_tables(spark, data_dir))
    )


def approx_similar_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five nearest neighbours of each hit within its target, by interaction similarity (Jaccard >= 0.7)."""
    return similarity.find_nearest_hits(
        _load_hit_profiles(Campaign.from_tables(spark, data_dir))
    )


def hit_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each target's hits into families (single linkage, similarity 0.8) and report each one's best binder."""
    campaign = Campaign.from_tables(spark, data_dir)
    return similarity.cluster_hit_families(
        _load_hit_profiles(campaign),
        compute_mean_energies(frame_totals(campaign.table("energy_terms"))),
    )


def binding_energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fingerprinted frame's binding energy from its interactions with a per-target ridge model.

    Writes the weights, the predictions and each target's error on held-out frames.
    """
    return models.train_energy_model(Campaign.from_tables(spark, data_dir))


def _load_fingerprint_tables(campaign: Campaign) -> tuple[DataFrame, DataFrame]:
    return campaign.table("fingerprint_cells"), campaign.table("traj_frames")


def _load_renumbered_occupancies(campaign: Campaign) -> DataFrame:
    return occupancy.renumber_residues(
        occupancy.compute_occupancies(*_load_fingerprint_tables(campaign)),
        campaign.renumbering(),
    )


def _load_top_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    campaign = Campaign.from_tables(spark, data_dir)
    return occupancy.get_top_contacts(
        _load_renumbered_occupancies(campaign), campaign.settings.occupancy_threshold
    )


def _load_hit_profiles(campaign: Campaign) -> DataFrame:
    occupancies = occupancy.compute_occupancies(*_load_fingerprint_tables(campaign))
    return similarity.build_hit_profiles(
        occupancies, campaign.settings.occupancy_threshold
    )

"""Queries on raw coordinates, unwrapped molecules, backbone fitting and collective motions. Lengths are in nm."""

from pyspark.sql import DataFrame, SparkSession

from trajmill.campaign import Campaign
from trajmill.functions.chemistry import LIGAND_NAME
from trajmill.functions.numeric import ps_to_ns
from trajmill.jobs import ingest, models
from trajmill.keys import ATOM, FRAME, SYSTEM, XYZ
from trajmill.layout import RMSF_FILES
from trajmill.operators import contact_maps, series, torsions
from trajmill.operators.periodic import make_whole
from trajmill.operators.superposition import (
    Fit,
    fit_frames,
    explode_fitted_positions,
    build_reference_structures,
)
from trajmill.operators.surface import compute_surface_areas
from trajmill.operators.trajectories import Trajectories, find_frame_gaps
from trajmill.scratch import materialize

_ATOM_LABEL_COLUMNS = ["atom_name", "resname", "resid"]


def trajectory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input frame's validation status and failure reason. Writes valid frames and quarantines the rest."""
    return ingest.ingest_trajectories(Campaign.from_tables(spark, data_dir))


def trajectory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trajectory's ranges of missing or invalid frames to re-fetch, including leading and trailing gaps."""
    trajectories = Campaign.from_tables(spark, data_dir).trajectories
    return find_frame_gaps(trajectories.status(), trajectories.frames)


def whole_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atom positions of all valid frames, with each molecule unwrapped and its centre inside the box."""
    trajectories = Campaign.from_tables(spark, data_dir).trajectories
    return make_whole(
        trajectories.place(trajectories.atoms.select(*ATOM, "mol_id"))
    ).select(*FRAME, "atom_id", *XYZ)


def reference_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's protein-ligand complex in the valid frame closest to time zero."""
    _, reference = _prepare_fit(spark, data_dir)
    return reference.filter("in_complex").select(
        *ATOM, "frame", ps_to_ns().alias("time_ns"), *XYZ
    )


def superposed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complex in each valid frame, rotated and translated to best fit the reference backbone."""
    return explode_fitted_positions(fit_frames(*_prepare_fit(spark, data_dir)))


def backbone_torsions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each residue's mean phi and psi angles and their stability, to identify hinges without fitting."""
    return torsions.compute_circular_means(
        torsions.compute_backbone_angles(
            Campaign.from_tables(spark, data_dir).trajectories
        )
    )


def residue_contact_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the C-alpha contact frequency (within 0.8 nm) per residue pair, to show where a fold opens and closes."""
    return contact_maps.compute_residue_contacts(
        Campaign.from_tables(spark, data_dir).trajectories
    )


def surface_area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the solvent-accessible surface area of protein and ligand, and the buried area, per valid frame."""
    return compute_surface_areas(
        Campaign.from_tables(spark, data_dir).trajectories, LIGAND_NAME
    )


def rmsf_binding_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each residue's RMSF change on ligand binding (negative is more rigid), from stored C-alpha profiles."""
    campaign = Campaign.from_tables(spark, data_dir)
    return series.compute_rmsf_shift(
        campaign.stored_series(RMSF_FILES["calpha"]), campaign.settings.hit_prefix
    )


def target_shared_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each frame onto two principal components fitted on all runs of its target, so hits are comparable.

    Writes each target's mean structure and axes for projecting later frames.
    """
    return models.learn_shared_components(Campaign.from_tables(spark, data_dir))


def _prepare_fit(spark: SparkSession, data_dir: str) -> tuple[Trajectories, DataFrame]:
    campaign = Campaign.from_tables(spark, data_dir)
    return campaign.trajectories, build_reference_structures(
        campaign.trajectories, campaign.index_files()
    )

"""Jobs that train one model per target, persist it and apply it to all frames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.campaign import Campaign
from trajmill.jobs.common import job
from trajmill.operators import covariance, energy_model, principal_components
from trajmill.operators.binding_energy import frame_totals
from trajmill.operators.superposition import (
    share_anchor_reference,
    fit_frames,
    build_reference_structures,
)
from trajmill.scratch import materialize
from trajmill.sinks.datasets import write_csv, write_table


@job
def train_energy_model(campaign: Campaign) -> DataFrame:
    """Train a binding energy model on interaction fingerprints and return a prediction for each fingerprinted frame.

    Writes ``weights``, ``predictions`` and the held-out ``test_errors`` under ``<output>/EnergyModel/``.
    """
    folder = f"{campaign.output}/EnergyModel"
    totals_df = frame_totals(campaign.table("energy_terms"))
    labelled_df = energy_model.build_labelled_frames(
        campaign.table("fingerprint_cells"), campaign.table("traj_frames"), totals_df
    )
    weights_df = write_table(energy_model.fit(labelled_df), f"{folder}/weights")
    predictions_df = write_table(
        energy_model.predict(labelled_df, weights_df), f"{folder}/predictions"
    )
    write_csv(energy_model.compute_test_errors(predictions_df), f"{folder}/test_errors")
    return predictions_df


@job
def learn_shared_components(campaign: Campaign) -> DataFrame:
    """Fit a two-component PCA across all runs of each target and return every frame's projection onto those axes.

    Writes ``<output>/SharedComponents/axes``. Each target's row contains everything needed to project new
    frames: the reference ``atoms`` for superposition, the ``mean_structure``, ``axis1`` and ``axis2``.
    """
    keys = ["target"]
    trajectories = campaign.trajectories
    reference_df = share_anchor_reference(
        build_reference_structures(trajectories, campaign.index_files())
    )
    vectors_df = materialize(
        covariance.frame_vectors(
            fit_frames(trajectories, reference_df, backbone_only=True)
        )
    )
    axes_df = principal_components.all_solved(
        principal_components.axes_of_frames(vectors_df, keys)
    )
    anchors_df = covariance.fit_atom_lists(
        reference_df.filter(F.col("hit") == F.col("anchor_hit")), [*keys, "anchor_hit"]
    )
    model_df = anchors_df.join(axes_df, keys).withColumn(
        "mean_structure", principal_components.mean_structure()
    )
    model_df = write_table(model_df, f"{campaign.output}/SharedComponents/axes")
    n_coordinates = model_df.agg(F.zeroifnull(F.sum(F.size("mean")))).first()[0]
    return principal_components.project(
        vectors_df, model_df, keys, "anchor_hit", n_coordinates=n_coordinates
    ).drop("time_ns")

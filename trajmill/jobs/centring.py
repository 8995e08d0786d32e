"""Centre trajectories: make molecules whole and re-image chains, ligand and solvent around the protein.

Writes the Parquet table ``Centred/_tables/positions``, partitioned by system, including each frame's time and
box. Each run overwrites the table. The raw positions are not modified.
"""

from dataclasses import replace

from pyspark.sql import functions as F

from trajmill.campaign import Campaign
from trajmill.functions.chemistry import is_protein
from trajmill.jobs.common import (
    JobResult,
    finalize_job,
    job,
    get_job_file_writer,
    get_table_path,
)
from trajmill.keys import ATOM, BOX, FRAME, SYSTEM, XYZ
from trajmill.operators.inventory import discover_systems
from trajmill.operators.periodic import centre_on_protein, make_chunk_whole
from trajmill.operators.stretches import ATOM_LIST_TYPE
from trajmill.scratch import materialize
from trajmill.sinks.datasets import write_trajectories

JOB_NAME = "centring"


@job
def run(campaign: Campaign) -> JobResult:
    """Centre all valid frames of in-scope systems. Systems with no protein or no valid frames are marked blocked."""
    campaign = campaign.scoped()
    is_protein_atom = is_protein(campaign.settings.protein_names)
    flags_df = (
        campaign.table("topology_atoms")
        .groupBy(*SYSTEM)
        .agg(F.bool_or(is_protein_atom).alias("has_protein"))
    )
    systems_df = (
        discover_systems(campaign.entries())
        .select(*SYSTEM)
        .join(flags_df, SYSTEM, "left")
    )
    systems_df = materialize(systems_df.fillna(False))

    trajectories = campaign.only(systems_df.filter("has_protein")).trajectories
    centred_df = trajectories.map_frames(
        trajectories.atoms.select(*ATOM, "mol_id", is_protein_atom.alias("is_protein")),
        lambda chunk: [centre_on_protein(make_chunk_whole(chunk)).atom_lists()],
        f"atoms {ATOM_LIST_TYPE}",
    ).select(*FRAME, "atoms", "time_ps", *BOX)
    read_positions = write_trajectories(
        centred_df, "atoms", get_table_path(campaign, JOB_NAME, "positions")
    )

    missing_checks = {
        "protein atoms": ~F.col("has_protein"),
        "sound frames": F.isnull("count"),
    }
    missing = F.coalesce(
        *[F.when(is_missing, label) for label, is_missing in missing_checks.items()],
        F.lit(""),
    )
    states_df = systems_df.join(
        trajectories.sound_frames().groupBy(*SYSTEM).count(), SYSTEM, "left"
    )
    states_df = states_df.withColumns(
        {"missing": missing, "state": F.when(missing != "", "blocked")}
    )
    # All valid frames have been written, so the report can use them instead of scanning every system's output files.
    result = finalize_job(
        campaign,
        JOB_NAME,
        states_df,
        get_job_file_writer(campaign, JOB_NAME),
        trajectories.sound_frames(),
    )
    return replace(result, rows=read_positions().select(*FRAME, "atom_id", *XYZ))

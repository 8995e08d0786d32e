"""Reporting jobs over a campaign's existing results: a scorecard, a shortlist and per-system charts."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.campaign import Campaign
from trajmill.functions.numeric import sum_columns
from trajmill.jobs.common import (
    job,
    get_job_file_writer,
    get_job_folder,
    get_table_path,
)
from trajmill.keys import FILE, SYSTEM
from trajmill.layout import HBOND_COUNT_FILE, RMSF_FILES
from trajmill.operators import (
    binding_energy,
    charts,
    landscape,
    occupancy,
    residue_energy,
)
from trajmill.operators.inventory import discover_systems
from trajmill.operators.tiers import assign_pareto_tiers
from trajmill.scratch import materialize
from trajmill.session import run_concurrently
from trajmill.sinks.datasets import write_csv_per_group, write_table
from trajmill.sinks.images import as_svg
from trajmill.sinks.named_files import summary_file, system_path, text_file, write_files
from trajmill.sources.decomposition import residue_energies

SCORECARD_FILE = "hit_scorecard.csv"


@job
def write_scorecard(campaign: Campaign) -> DataFrame:
    """Write each analysis's key metric to ``<output>/hit_scorecard.csv``, one row per system, and return the rows."""
    campaign = campaign.scoped()
    scorecard_df = _build_system_scorecard(
        campaign,
        _binding_energies(campaign),
        residue_energy.strongest_residues(_residue_energies(campaign)).select(
            *SYSTEM, "strongest_residue"
        ),
        _top_contacts(campaign, n=1)
        .select(*SYSTEM, F.col("residue").alias("top_contact"))
        .distinct(),
        _series_means(campaign),
    )
    n_results = sum_columns(
        F.isnotnull(name).cast("int") for name in scorecard_df.drop(*SYSTEM).columns
    )
    result_df = materialize(scorecard_df.withColumn("n_results", n_results))
    write_files(campaign.output, summary_file(result_df, SCORECARD_FILE))
    return result_df


@job
def write_shortlist(campaign: Campaign) -> DataFrame:
    """Rank each target's hits into Pareto tiers by low binding energy, high hydrogen bond count and low RMSF.

    Tier 1 contains the non-dominated hits, which are written to ``Shortlist/csv/target=<target>/*.csv`` in
    ascending order of binding energy. Each run overwrites that folder. Hits without a binding energy are excluded.
    """
    campaign = campaign.scoped()
    scorecard_df = _build_system_scorecard(
        campaign, _binding_energies(campaign), _series_means(campaign)
    )
    costs = [F.col("binding_energy"), -F.col("mean_hbonds"), F.col("mean_rmsf")]
    tiers_df = assign_pareto_tiers(
        materialize(scorecard_df.filter(F.isnotnull("binding_energy"))), costs
    )
    result_df = write_table(tiers_df, get_table_path(campaign, "shortlist"))
    top_tier_df = result_df.filter(F.col("tier") == 1).select(
        *scorecard_df.columns, F.struct("binding_energy", "hit").alias("order")
    )
    write_csv_per_group(
        top_tier_df, f"{get_job_folder(campaign, 'shortlist')}/csv", ["target"], "order"
    )
    return result_df


@job
def draw_charts(campaign: Campaign) -> DataFrame:
    """Write ``<output>/Charts/<target>/<hit>/<chart>.svg`` for every stored result and return the charts."""
    series_df = materialize(
        campaign.stored_series(HBOND_COUNT_FILE, *RMSF_FILES.values())
    )
    series_df = charts.in_lines(series_df.withColumnRenamed("line_no", "order"), FILE)
    is_hbond_count = F.col("file_name") == HBOND_COUNT_FILE
    file_stem = F.substring_index("file_name", ".", 1)
    grid_df = landscape.energy_grid(
        campaign.stored_projections(), campaign.settings.temperature
    )
    chart_dfs = [
        charts.occupancy_bars(
            _top_contacts(campaign, occupancy.TOP_CONTACTS), F.lit("occupancy")
        ),
        charts.energy_bars(
            residue_energy.top_residues(_residue_energies(campaign)),
            F.lit("top_residues"),
        ),
        charts.hbond_curves(series_df.filter(is_hbond_count), F.lit("hbonds")),
        charts.fluctuation_curves(series_df.filter(~is_hbond_count), file_stem),
        charts.landscape_maps(grid_df, F.lit("landscape")),
    ]

    def render(chart_df: DataFrame) -> DataFrame:
        svg = as_svg(F.col("shapes")).alias("svg")
        return materialize(
            chart_df.filter(F.col("n_values") > 0).select(
                *SYSTEM, "chart", "n_values", svg
            )
        )

    svg_df = reduce(
        DataFrame.unionByName,
        run_concurrently(campaign.spark, *[partial(render, df) for df in chart_dfs]),
    )
    get_job_file_writer(campaign, "charts").write(
        text_file(svg_df, system_path(F.col("chart"), ".svg"), "chart", "svg")
    )
    return svg_df


def _build_system_scorecard(campaign: Campaign, *metric_dfs: DataFrame) -> DataFrame:
    scorecard_df = discover_systems(campaign.entries()).select(*SYSTEM)
    for metric_df in metric_dfs:
        scorecard_df = scorecard_df.join(metric_df, SYSTEM, "left")
    return scorecard_df


def _binding_energies(campaign: Campaign) -> DataFrame:
    energies_df = binding_energy.compute_mean_energies(
        binding_energy.frame_totals(campaign.table("energy_terms"))
    )
    return energies_df.select(*SYSTEM, F.col("mean_energy").alias("binding_energy"))


def _series_means(campaign: Campaign) -> DataFrame:
    metric_files = {"mean_hbonds": HBOND_COUNT_FILE, "mean_rmsf": RMSF_FILES["calpha"]}
    means = [
        F.avg(F.when(F.col("file_name") == file, F.col("y"))).alias(name)
        for name, file in metric_files.items()
    ]
    return campaign.stored_series(*metric_files.values()).groupBy(*SYSTEM).agg(*means)


def _residue_energies(campaign: Campaign) -> DataFrame:
    return residue_energies(
        campaign.table("decomp_files"), campaign.settings.ligand_name
    )


def _top_contacts(campaign: Campaign, n: int) -> DataFrame:
    occupancy_df = occupancy.compute_occupancies(
        campaign.table("fingerprint_cells"), campaign.table("traj_frames")
    )
    renumbered_df = occupancy.renumber_residues(occupancy_df, campaign.renumbering())
    return occupancy.get_top_contacts(
        renumbered_df, campaign.settings.occupancy_threshold, n
    )

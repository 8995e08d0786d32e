"""Command-line interface for running batch jobs, updating streaming tables and evaluating named queries."""

import argparse
import dataclasses
import logging
import sys
from collections.abc import Sequence

from trajmill.campaign import Campaign
from trajmill.jobs import (
    binding_energy,
    centring,
    free_energy_landscape,
    hbond_series,
    ingest,
    interaction_occupancy,
    live,
    models,
    overview,
    residue_ranking,
    rmsf,
    whole_campaign,
)
from trajmill.jobs.common import JobResult
from trajmill.plans import catalog
from trajmill.session import build_session
from trajmill.settings import ConfigurationError, Settings

JOBS = {
    "campaign": whole_campaign.run,
    "binding-energy": binding_energy.run,
    "occupancy": interaction_occupancy.run,
    "rmsf": rmsf.run,
    "hbonds": hbond_series.run,
    "residue-ranking": residue_ranking.run,
    "landscape": free_energy_landscape.run,
    "export-rmsf": rmsf.export_stored,
    "export-landscapes": free_energy_landscape.export_stored,
    "repair-topologies": binding_energy.repair_topologies,
    "scorecard": overview.write_scorecard,
    "shortlist": overview.write_shortlist,
    "charts": overview.draw_charts,
    "campaign-charts": whole_campaign.run_for_charts,
    "centre-trajectories": centring.run,
    "ingest-trajectories": ingest.ingest_trajectories,
    "ingest-energies": ingest.load_energy_terms,
    "salvage-series": ingest.salvage_series,
    "audit-decompositions": ingest.audit_decompositions,
    "energy-model": models.train_energy_model,
    "shared-components": models.learn_shared_components,
}

STREAMING_TABLES = {
    "series-points": live.series_points,
    "strongest-residues": live.strongest_residues,
    "work-queue": live.work_queue,
    "residue-occupancy": live.residue_occupancy,
    "binding-energies": live.binding_energies,
    "hbond-counts": live.hbond_counts,
    "hourly-throughput": live.hourly_throughput,
    "run-sessions": live.run_sessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trajmill").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except ConfigurationError as error:
        print(f"trajmill: {error}", file=sys.stderr)
        return 2
    return 0


def _run_job(arguments: argparse.Namespace) -> None:
    result = JOBS[arguments.job](_build_campaign(arguments))
    if isinstance(result, JobResult):
        print(", ".join(f"{count} {name}" for name, count in result.counts.items()))
        result = result.rows
    result.show(truncate=40)


def _run_stream(arguments: argparse.Namespace) -> None:
    table = STREAMING_TABLES[arguments.table](_build_campaign(arguments))
    if arguments.every:
        table.start(processingTime=arguments.every).awaitTermination()
    else:
        table.catch_up().show(truncate=40)


def _run_query(arguments: argparse.Namespace) -> None:
    result_df = catalog.all_queries()[arguments.name](build_session(), arguments.tables)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def _list_commands(_arguments: argparse.Namespace) -> None:
    for command, registry in [
        ("run", JOBS),
        ("follow", STREAMING_TABLES),
        ("query", catalog.all_queries()),
    ]:
        for name, function in registry.items():
            print(f"{command} {name}: {function.__doc__.splitlines()[0]}")


def _build_campaign(arguments: argparse.Namespace) -> Campaign:
    field_names = {field.name for field in dataclasses.fields(Settings)}
    overrides = {
        name: value
        for name, value in vars(arguments).items()
        if name in field_names and value is not None
    }
    settings = (
        Settings.load(arguments.config, **overrides)
        if arguments.config
        else Settings(**overrides)
    )
    if not settings.output:
        raise ConfigurationError(
            "Name an 'output' folder, in the configuration file or with --output."
        )
    return Campaign(build_session(), settings)


def _build_parser() -> argparse.ArgumentParser:
    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument(
        "--config", help="TOML file with the settings; the options below override it"
    )
    settings.add_argument("--tables", help="folder of the campaign's Parquet tables")
    settings.add_argument(
        "--root", help="the campaign's folder tree, for the listing and the text files"
    )
    settings.add_argument("--output", help="folder to write to")
    settings.add_argument("--targets", nargs="+", help="targets to analyse")
    settings.add_argument(
        "--repair-targets",
        nargs="*",
        help="targets whose topologies need the torsion repair",
    )
    settings.add_argument("--hit-prefix", help="start of the names of ligand folders")
    settings.add_argument("--ligand-name", help="residue name of the ligand")
    settings.add_argument(
        "--protein-names", nargs="+", help="residue names that count as protein"
    )
    settings.add_argument(
        "--receptor-group", type=int, help="index group of the receptor"
    )
    settings.add_argument("--ligand-group", type=int, help="index group of the ligand")
    settings.add_argument(
        "--rmsf-groups", type=int, nargs="+", help="1 protein, 3 C-alpha, 4 backbone"
    )
    settings.add_argument(
        "--occupancy-threshold",
        type=float,
        help="summed occupancy that a residue must exceed",
    )
    settings.add_argument("--temperature", type=float, help="kelvin, for free energies")
    settings.add_argument(
        "--waves",
        type=int,
        help="portions in which resumable jobs finish their systems",
    )
    settings.add_argument(
        "--files-per-batch", type=int, help="most files per micro-batch of a live table"
    )
    settings.add_argument(
        "--table-buckets",
        type=int,
        help="buckets into which a new live table is divided",
    )

    parser = argparse.ArgumentParser(prog="trajmill", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run_parser = commands.add_parser("run", parents=[settings], help="run a job")
    run_parser.add_argument("job", choices=JOBS)
    run_parser.set_defaults(command=_run_job)

    follow_parser = commands.add_parser(
        "follow", parents=[settings], help="bring a live table up to date"
    )
    follow_parser.add_argument("table", choices=STREAMING_TABLES)
    follow_parser.add_argument(
        "--every",
        help="keep running and look for input at this interval, such as '1 minute'",
    )
    follow_parser.set_defaults(command=_run_stream)

    query_parser = commands.add_parser(
        "query", help="evaluate a named query under default settings"
    )
    query_parser.add_argument("name", choices=catalog.all_queries(), metavar="name")
    query_parser.add_argument(
        "--tables", required=True, help="folder of the campaign's Parquet tables"
    )
    query_parser.add_argument(
        "--save",
        help="write the rows to this new Parquet folder instead of showing the first",
    )
    query_parser.set_defaults(command=_run_query)

    commands.add_parser(
        "list", help="describe all jobs, live tables and queries"
    ).set_defaults(command=_list_commands)
    return parser

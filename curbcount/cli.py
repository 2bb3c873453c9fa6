"""Command-line interface for the batch job, table load, dashboard refresh and named queries."""

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from curbcount.plans.batch.census import COUNTY_FIPS
from curbcount.plans.batch.layers import JobPaths, build_output_layers, summarise_layers
from curbcount.plans.batch.trips import TripRules
from curbcount.plans.dashboard.controls import Controls
from curbcount.plans.dashboard.extract import refresh_extract
from curbcount.plans.dashboard.states import write_dashboard
from curbcount.plans.dashboard.workbook import get_table_sizes, write_views
from curbcount.plans.handoff.loading import (
    load,
    load_strict,
    publish,
    validate_delivery,
)
from curbcount.plans.study import Scope
from curbcount.registry import all_queries
from curbcount.session import build_session
from curbcount.sources.catalog import CatalogTable
from curbcount.sources.csv_files import read_lines
from curbcount.sources.dataset import Dataset
from curbcount.sources.files import join_path
from curbcount.sources.parquet import overwrite_parquet
from curbcount.sources.workspace import staging_scope


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _resolve_job_paths(options: argparse.Namespace) -> JobPaths:
    return JobPaths.resolve(options.root, options.trips, options.census, options.output)


def _get_provided_options(
    options: argparse.Namespace, names: Iterable[str]
) -> dict[str, object]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _build(options: argparse.Namespace) -> None:
    """Write the cleaned layers, the demand table and its CSV export."""
    paths = _resolve_job_paths(options)
    layers = build_output_layers(
        _create_session(options), paths, TripRules(options.year), options.county
    )
    summarise_layers(layers).show(truncate=False)


def _publish(options: argparse.Namespace) -> None:
    """Run the build, then load the CSV export into the typed table."""
    paths = _resolve_job_paths(options)
    table = CatalogTable(options.table, options.location)
    with staging_scope(spark := _create_session(options)):
        publish(spark, paths, table, TripRules(options.year), options.county)


def _load(options: argparse.Namespace) -> None:
    """Load CSV files into the typed table."""
    table = CatalogTable(options.table, options.location)
    with staging_scope(spark := _create_session(options)):
        delivery = validate_delivery(read_lines(spark, options.files))
        if options.skip_bad_files_to:
            overwrite_parquet(
                delivery.aborted, join_path(options.skip_bad_files_to, "aborted_files")
            )
            load(delivery, table)
        else:
            load_strict(delivery, table)


def _dashboard(options: argparse.Namespace) -> None:
    """Refresh the extract, the views and the saved states from the published table."""
    dataset = Dataset(_create_session(options), options.data)
    output_dir = options.output
    extract = refresh_extract(
        options.table, dataset.boundaries(), join_path(output_dir, "extract")
    )
    saved_state = dataset.dashboard_states(), dataset.view_selections()
    controls = Controls(**_get_provided_options(options, Controls().bounds))
    tables = extract.demand, extract.boundaries
    with staging_scope(dataset.spark):
        write_dashboard(*tables, *saved_state, join_path(output_dir, "dashboard"))
        get_table_sizes(
            write_views(*tables, join_path(output_dir, "views"), controls)
        ).show()


def _run(options: argparse.Namespace) -> None:
    """Run a query or job on a data directory."""
    query = all_queries()[options.name]
    query_kwargs = {}

    def forward_option(parameter: str, value: object, *flags: str) -> None:
        if provided := list(_get_provided_options(options, flags)):
            if parameter not in inspect.signature(query).parameters:
                raise ValueError(
                    f"{options.name} takes no --{provided[0].replace('_', '-')}"
                )
            query_kwargs[parameter] = value

    for name in ("output", "seed", "redo", "months_per_step"):
        forward_option(name, getattr(options, name), name)
    scope = Scope(
        TripRules(**_get_provided_options(options, ["year"])),
        **_get_provided_options(options, ["county"]),
    )
    forward_option("scope", scope, "year", "county")
    forward_option(
        "controls",
        Controls(**_get_provided_options(options, Controls().bounds)),
        *Controls().bounds,
    )

    spark = _create_session(options)
    with staging_scope(spark):
        result = query(spark, options.data, **query_kwargs)
        if options.save:
            result = overwrite_parquet(result, join_path(options.save, options.name))
        result.show(truncate=40)  # Wide enough for any number in scientific notation.


def _list(_options: argparse.Namespace) -> None:
    """List the queries and jobs available to `run`."""
    for name, query in all_queries().items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbcount", description="Taxi demand by census tract."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for action in (_build, _publish, _load, _dashboard, _run, _list):
        name = action.__name__.lstrip("_")
        commands[name] = subparsers.add_parser(name, help=action.__doc__)
        commands[name].set_defaults(action=action)

    for job_parser in (commands["build"], commands["publish"]):
        job_parser.add_argument(
            "--root", help="a storage root that supplies the three paths below"
        )
        job_parser.add_argument("--trips", help="raw trips as Parquet")
        job_parser.add_argument("--census", help="raw census rows as Parquet")
        job_parser.add_argument("--output", help="the folder for the four outputs")
        job_parser.add_argument("--year", type=int, default=TripRules.year)
        job_parser.add_argument(
            "--county", default=COUNTY_FIPS, help="the first five digits of its tracts"
        )
    for load_parser in (commands["publish"], commands["load"]):
        load_parser.add_argument(
            "--table", required=True, help="the table to replace: namespace.table"
        )
        load_parser.add_argument(
            "--location", help="where the table's folder is to lie"
        )
    commands["load"].add_argument(
        "files", help="a CSV file, or a folder or pattern of them"
    )
    commands["load"].add_argument(
        "--skip-bad-files-to",
        metavar="FOLDER",
        help="load the good files and list the bad ones under this folder, instead of failing",
    )

    dashboard_parser = commands["dashboard"]
    dashboard_parser.add_argument(
        "--table", required=True, help="the published demand table"
    )
    dashboard_parser.add_argument(
        "--data", required=True, help="the folder with boundaries and states"
    )
    dashboard_parser.add_argument(
        "--output", required=True, help="the folder for what the charts read"
    )

    run_parser = commands["run"]
    run_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `list`"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument("--output", help="where a job keeps what it writes")
    run_parser.add_argument(
        "--save", help="a folder in which to keep the result, under its name"
    )
    run_parser.add_argument(
        "--seed", type=int, help="for samples, resamples and clusterings"
    )
    run_parser.add_argument("--year", type=int, help="the year whose trips count")
    run_parser.add_argument("--county", help="the first five digits of its tracts")
    run_parser.add_argument(
        "--redo", type=int, nargs="+", help="months to backfill again, like 201703"
    )
    run_parser.add_argument(
        "--months-per-step", type=int, help="how many a backfill commits at once"
    )
    for view_parser in (dashboard_parser, run_parser):
        for name, default in Controls().bounds.items():
            flag = f"--{name.replace('_', '-')}"
            view_parser.add_argument(
                flag, type=type(default), help=f"a control of the views ({default:g})"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid options or data, print the error and exit with status 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbcount").setLevel(logging.INFO)
    try:
        options.action(options)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")

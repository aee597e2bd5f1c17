"""Load, query and maintain the electricity warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from starmart.jobs import all_jobs
from starmart.plans.energy import EXTRACT_COLUMNS
from starmart.plans.inputs import SCHEMAS
from starmart.plans.load.landing import get_delivered_files
from starmart.plans.load.refresh import compute_refresh_totals, refresh_warehouse
from starmart.plans.maintenance.corrections import (
    UNRESOLVED_REVISIONS,
    correct_warehouse,
)
from starmart.plans.maintenance.releases import apply_release
from starmart.plans.reports.timings import publish_timings, benchmark_breakdowns
from starmart.session import build_session
from starmart.sources.exports import export_paths
from starmart.sources.retention import find_stale_paths
from starmart.sources.views import register_views
from starmart.sources.warehouse import Warehouse
from starmart.streaming import extract, figures, revisions

_SHOWN_ROWS = 40

_FEED_STREAMS = {
    "daily_revisions": revisions.follow_daily_revisions,
    "fact_keys": revisions.follow_fact_keys,
    "latest_figures": figures.follow_latest_figures,
    "group_totals": figures.follow_group_totals,
    "solar_cohorts": figures.follow_solar_cohorts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    options.command(options)


def _run_refresh(options: argparse.Namespace) -> None:
    """Run a full refresh of the warehouse from CSV files with headers."""
    warehouse = Warehouse(build_session(), options.warehouse)
    delivery = get_delivered_files(
        warehouse.spark, options.csv, options.delimiter, options.multiline
    )
    refresh_warehouse(warehouse, delivery, _get_load_time(options), options.run_id)
    _write_or_show(compute_refresh_totals(warehouse))


def _run_release(options: argparse.Namespace) -> None:
    """Apply a partial release (CSV files with headers) to the star schema, reports and exports."""
    warehouse = Warehouse(build_session(), options.warehouse)
    delivery = get_delivered_files(
        warehouse.spark, options.csv, options.delimiter, options.multiline
    )
    records, malformed = delivery.land(EXTRACT_COLUMNS)
    apply_release(warehouse, records, _get_load_time(options))
    _write_or_show(malformed.groupBy("file_name", "fault").count())


def _run_corrections(options: argparse.Namespace) -> None:
    """Apply a corrections feed to the fact table, summary table, reports and exports."""
    warehouse = Warehouse(build_session(), options.warehouse)
    feed = warehouse.spark.read.schema(SCHEMAS["observation_revisions"]).parquet(
        options.feed
    )
    correct_warehouse(warehouse, feed)
    _write_or_show(warehouse.read(UNRESOLVED_REVISIONS).groupBy("status").count())


def _run_benchmark(options: argparse.Namespace) -> None:
    """Benchmark the latest breakdown on the star schema versus the summary table."""
    warehouse = Warehouse(build_session(), options.warehouse)
    session_id = int(datetime.now(UTC).timestamp())
    timings = benchmark_breakdowns(warehouse.snapshot(), session_id, options.runs)
    _write_or_show(publish_timings(warehouse, timings))


def _list_jobs(_: argparse.Namespace) -> None:
    """List the batch jobs."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one batch job."""
    job = all_jobs()[options.job]
    df = job(
        build_session(),
        options.data,
        **_filter_accepted_kwargs(job, location=options.warehouse),
    )
    _write_or_show(df, options.output)


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse. Tables are named <layer>.<table>."""
    warehouse = Warehouse(build_session(), options.warehouse)
    register_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.query), options.output)


def _run_stream(options: argparse.Namespace) -> None:
    """Stream Parquet files from an input directory into a live table."""
    spark = build_session()
    if options.stream == "observations":
        df = extract.read_arrivals(spark, options.inbox)
        start_query = extract.follow_observations
    else:
        df = revisions.read_feed(spark, options.inbox)
        start_query = _FEED_STREAMS[options.stream]
    start_query(
        df, Warehouse(spark, options.warehouse), options.every
    ).awaitTermination()


def _list_folders(options: argparse.Namespace) -> None:
    """List the current table and export directories, or the stale ones."""
    warehouse = Warehouse(build_session(), options.warehouse)
    if options.superseded:
        stale_paths = find_stale_paths(warehouse, timedelta(hours=options.grace_hours))
        folders = [warehouse.folder.url(entry.path) for entry in stale_paths]
    else:
        folders = [*warehouse.in_use(), *export_paths(warehouse)]
    for folder in folders:
        print(folder)


def _get_load_time(options: argparse.Namespace) -> datetime:
    return options.loaded_at or datetime.now(UTC).replace(tzinfo=None)


def _filter_accepted_kwargs(function: Callable, **kwargs: object) -> dict[str, object]:
    parameters = inspect.signature(function).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_SHOWN_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh = add_command("refresh", _run_refresh)
    release = add_command("release", _run_release)
    refresh.add_argument("--run-id", help="repeat a stopped run's id to resume it")
    for loader in (refresh, release):
        loader.add_argument("--csv", required=True, help="a file, folder or glob")
        loader.add_argument(
            "--delimiter", default=",", help="between fields; default: a comma"
        )
        loader.add_argument(
            "--multiline", action="store_true", help="quoted text has line breaks"
        )
        loader.add_argument(
            "--loaded-at", type=datetime.fromisoformat, help="in UTC; default: now"
        )

    correct = add_command("correct", _run_corrections)
    correct.add_argument(
        "--feed", required=True, help="Parquet files with all revisions so far"
    )

    benchmark = add_command("benchmark", _run_benchmark)
    benchmark.add_argument(
        "--runs", type=int, default=7, help="timed runs after the warm-up"
    )

    add_command("jobs", _list_jobs)

    run = add_command("run", _run)
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run.add_argument(
        "--data", required=True, help="a folder of input tables, or a warehouse"
    )
    run.add_argument(
        "--warehouse", help="where the job stores its tables; default: scratch"
    )

    sql = add_command("sql", _run_sql)
    sql.add_argument("query")

    follow = add_command("follow", _run_stream)
    follow.add_argument("stream", choices=["observations", *_FEED_STREAMS])
    follow.add_argument(
        "--inbox", required=True, help="the folder that files arrive in"
    )
    follow.add_argument(
        "--every", help="such as '5 minutes'; default: catch up, then stop"
    )

    folders = add_command("folders", _list_folders)
    folders.add_argument(
        "--superseded", action="store_true", help="list the unused ones"
    )
    folders.add_argument(
        "--grace-hours", type=float, default=24, help="unused for so long"
    )

    for subparser in (refresh, release, correct, benchmark, sql, follow, folders):
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
    for subparser in (run, sql):
        subparser.add_argument(
            "--output", help="a new folder for the result; default: show it"
        )
    return parser

"""Run the station-availability jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from docklens.dashboard import panels
from docklens.dashboard.stored import dashboard_panels
from docklens.functions.occupancy import STATUSES
from docklens.plans.backfill import DateRange, backfill
from docklens.plans.catalog import MODELS
from docklens.plans.gate import GateReport, QualityGateError, check_stored_models
from docklens.plans.hourly import run_hourly
from docklens.plans.loads import WriteMode, load_table
from docklens.plans.marts import ReprocessMode, Sources, build_marts
from docklens.plans.models import with_regions
from docklens.plans.storage import Storage
from docklens.quality.audits import reconcile
from docklens.queries import named_queries
from docklens.rebalancing.routes import FleetLimits, plan_truck_routes
from docklens.session import build_session
from docklens.sources.documents import select_staged_records
from docklens.sources.feeds import FEEDS, INFO_FEED, STATUS_FEED, read_json_files
from docklens.streaming.live import JOB_NAMES, LiveMarts
from docklens.streaming.loads import ingest_status
from docklens.streaming.marts import maintain_dimension
from docklens.streaming.runner import run_available_now, keep_up

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if the quality gate fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("docklens").setLevel(logging.INFO)
    if args.command is None:
        for name, query in named_queries().items():
            print(f"{name:34} {query.__doc__}")
        return 0
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except QualityGateError as error:
        print(f"quality gate failed: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the hourly job: stage landing data, load the warehouse, then build and validate the models."""
    result = run_hourly(
        spark,
        args.landing,
        args.storage,
        landed_until=args.landed_until,
        discover_keys=not args.declared_keys_only,
        reprocess=args.reprocess,
    )
    print(
        f"information: {result.info_fetched.rows_fetched} fetched, {result.info_loaded.rows_loaded} loaded"
    )
    print(
        f"status: {result.status_fetched.rows_fetched} fetched, {result.status_loaded.rows_loaded} loaded"
    )
    print(f"{len(result.gate.results)} assertions passed")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a Parquet source into a warehouse table; the table's name selects the loader."""
    result = load_table(
        Storage(spark, args.storage),
        spark.read.parquet(args.source),
        args.table,
        args.mode,
    )
    print(f"{result.loader} load: {result.outcome}, {result.rows_loaded} rows")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new and late-arriving JSON files exactly once: status into the warehouse, info into the dimension."""
    storage = Storage(spark, args.storage)
    documents = read_json_files(spark, args.folder, streaming=True)
    if args.feed == INFO_FEED.name:
        writer = maintain_dimension(documents, storage.staged_info, storage.dimension)
    else:
        writer = ingest_status(documents, storage.status, storage.rejects)
    _run_stream(writer, storage.path("progress", f"{args.feed}_stream"), args.every)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a live table from rows appended to the warehouse status table."""
    storage = Storage(spark, args.storage)
    writer = LiveMarts(storage).job(args.job)(storage.status.stream())
    _run_stream(writer, storage.path("progress", f"live_{args.job}"), args.every)


def _run_stream(
    writer: DataStreamWriter, checkpoint: str, every_seconds: int | None
) -> None:
    if every_seconds is None:
        run_available_now(writer, checkpoint)
    else:
        keep_up(writer, checkpoint, every_seconds)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all or selected models from the warehouse tables."""
    storage = Storage(spark, args.storage)
    sources = Sources(storage.info.read(), storage.status.read())
    built_models = build_marts(
        storage,
        sources,
        args.select,
        full_refresh=args.full_refresh,
        reprocess=args.reprocess,
    )
    print("built", ", ".join(built_models))


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List station-days that need a backfill because late-arriving staged rows are missing from the warehouse."""
    storage = Storage(spark, args.storage)
    _write_or_show(
        reconcile(
            select_staged_records(storage.staged_status.read()), storage.status.read()
        ),
        args.output,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a date range from staging, including late-arriving rows that the hourly job missed."""
    _report_check_results(
        backfill(Storage(spark, args.storage), DateRange(args.first_day, args.last_day))
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run every data quality assertion against all rows of the stored models."""
    _report_check_results(check_stored_models(Storage(spark, args.storage)))


def _report_check_results(gate_report: GateReport) -> None:
    for model, column, assertion, rows_checked, failures in gate_report.results:
        print(f"{model}.{column} {assertion}: {failures} of {rows_checked} fail")
    gate_report.raise_if_failed()


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the descriptions stored with the models."""
    for model, table in Storage(spark, args.storage).models.items():
        if table.exists():
            print(f"{model.name}: {table.description()}")
            for field in table.schema():
                print(
                    f"  {field.name} ({field.dataType.simpleString()}): {field.metadata.get('comment', '')}"
                )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the dashboard panels from the stored report."""
    report = Storage(spark, args.storage).report
    box = args.box and panels.BoundingBox(*args.box)
    for name, panel in dashboard_panels(
        report, args.hour, args.status, box, args.limit
    ).items():
        print(name)
        panel.orderBy(
            "row_no" if "row_no" in panel.columns else "item", ascending=name != "hours"
        ).show()


def _dispatch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Plan rebalancing truck routes for one hour of the stored report."""
    storage = Storage(spark, args.storage)
    stations = with_regions(
        panels.select_from_report(storage.report, args.hour), storage.dimension.read()
    )
    _write_or_show(
        plan_truck_routes(stations, FleetLimits(capacity=args.truck_capacity)),
        args.output,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_show(named_queries()[args.name](spark, args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docklens", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master URL such as local[8]; leave out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    run_parser = add_command("run", _run, "landing", "storage")
    run_parser.add_argument(
        "--landed-until",
        type=datetime.fromisoformat,
        help="ignore documents that landed later (UTC)",
    )
    run_parser.add_argument(
        "--declared-keys-only",
        action="store_true",
        help="do not look for further keys in the feeds",
    )
    load_parser = add_command("load", _load, "source", "storage", "table")
    load_parser.add_argument(
        "--mode", type=WriteMode, choices=list(WriteMode), default=WriteMode.REPLACE
    )
    stream_parser = add_command("stream", _stream, "folder", "storage")
    stream_parser.add_argument(
        "--feed", choices=[feed.name for feed in FEEDS], default=STATUS_FEED.name
    )
    follow_parser = add_command("follow", _follow, "storage")
    follow_parser.add_argument("job", choices=JOB_NAMES)
    for subparser in (stream_parser, follow_parser):
        subparser.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep running, rather than catch up and stop",
        )
    build_parser = add_command("build", _build, "storage")
    build_parser.add_argument(
        "--select", nargs="+", choices=[model.name for model in MODELS]
    )
    build_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="ignore stored marks and rebuild all history",
    )
    for subparser in (run_parser, build_parser):
        subparser.add_argument(
            "--reprocess",
            type=ReprocessMode,
            choices=list(ReprocessMode),
            default=ReprocessMode.AFTER_MARK,
        )
    reconcile_parser = add_command("reconcile", _reconcile, "storage")
    backfill_parser = add_command("backfill", _backfill, "storage")
    for date_arg in ("first_day", "last_day"):
        backfill_parser.add_argument(date_arg, type=date.fromisoformat)
    add_command("check", _check, "storage")
    add_command("describe", _describe, "storage")
    dashboard_parser = add_command("dashboard", _dashboard, "storage")
    dashboard_parser.add_argument("--status", choices=STATUSES)
    dashboard_parser.add_argument(
        "--box",
        type=float,
        nargs=4,
        metavar=("SOUTH", "NORTH", "WEST", "EAST"),
        help="map view",
    )
    dashboard_parser.add_argument(
        "--limit", type=int, help="the most stations on the map"
    )
    dispatch_parser = add_command("dispatch", _dispatch, "storage")
    dispatch_parser.add_argument(
        "--truck-capacity", type=int, default=FleetLimits.capacity, metavar="BIKES"
    )
    for subparser in (dashboard_parser, dispatch_parser):
        subparser.add_argument(
            "--hour", type=datetime.fromisoformat, help="UTC; by default the latest"
        )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=list(named_queries()), metavar="name")
    query_parser.add_argument("data_dir")
    for subparser in (reconcile_parser, dispatch_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="write all rows as Parquet to this new folder, rather than show a few",
        )
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser

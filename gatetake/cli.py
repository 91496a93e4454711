"""Run one job or query. The exit status is 0 on success and 1 on failure."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getmembers, isfunction, signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gatetake import schemas
from gatetake.audits import queries as audit_queries
from gatetake.forecast import queries as forecast_queries
from gatetake.forecast.model import RevenueModel
from gatetake.forecast.scenarios import Question
from gatetake.operators.frames import labels
from gatetake.plans import logs, publish
from gatetake.plans import queries as job_queries
from gatetake.plans.load import load
from gatetake.plans.refresh import log_formatter, refresh
from gatetake.plans.stage import control_totals, stage, stage_new
from gatetake.plans.transform import transform
from gatetake.reports import queries as report_queries
from gatetake.reports.kpis import Selection
from gatetake.session import build_session
from gatetake.sources import queries as source_queries
from gatetake.sources.extraction import extract
from gatetake.sources.lake import open_lake
from gatetake.sources.registry import DELIVERY_SOURCES, parse_registry
from gatetake.sources.trees import open_tree
from gatetake.staging import queries as staging_queries
from gatetake.staging.reader import Staging, open_latest_table
from gatetake.storage.layers import Layers
from gatetake.storage.scratch import release_scratch
from gatetake.storage.tables import write_parquet
from gatetake.streaming import queries as streaming_queries
from gatetake.streaming.customers import maintain_customers
from gatetake.streaming.exports import upsert_exports, ingest_deliveries
from gatetake.streaming.requests import score_request_stream
from gatetake.streaming.revenue import (
    maintain_concession_totals,
    maintain_ticket_revenue,
)
from gatetake.streaming.runner import (
    is_streaming_store,
    require_append_only,
    read_table_stream,
)
from gatetake.warehouse import queries as warehouse_queries
from gatetake.warehouse.dimensions import Calendar
from gatetake.warehouse.star import StoredStar, compute_control_totals, open_star

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

QUERIES = {
    name: query
    for module in (
        source_queries,
        staging_queries,
        warehouse_queries,
        report_queries,
        audit_queries,
        forecast_queries,
        job_queries,
        streaming_queries,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENTS = {
    "deliveries": {"help": "folder that the sources' patterns are relative to"},
    "lake": {"help": "folder of the data lake"},
    "staging": {"help": "folder of the staging tables"},
    "warehouse": {"help": "folder of the warehouse"},
    "root": {"help": "folder for the lake, staging, warehouse, logs and run history"},
    "data": {
        "help": "folder of staging tables, a built warehouse or a report snapshot"
    },
    "model": {"help": "folder of the saved model"},
    "logs": {"help": "folder with .log files"},
    "target": {"help": "folder to write to"},
    "store": {"help": "folder for the job's tables and progress"},
    "folder": {
        "help": "folder of staging, a warehouse, a snapshot, a model or a stream's table"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--sources": {
        "type": lambda path: parse_registry(Path(path).read_text(encoding="utf-8")),
        "default": DELIVERY_SOURCES,
        "help": "TOML file that declares the sources (default: the archives under drop/)",
    },
    "--report": {"help": "table for the files that could not be landed"},
    "--rescan": {
        "action": "store_true",
        "help": "open all archives again, to restore a damaged lake",
    },
    "--new-only": {
        "action": "store_true",
        "help": "stage only the files that are new or have changed",
    },
    "--detail": {
        "action": "store_true",
        "help": "add the ticket and concession detail sheets",
    },
    "--calendar": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "first and last day of the calendar (default: {} {})".format(
            *Calendar()
        ),
    },
    "--requests": {"help": "Parquet table of what-if requests"},
    "--out": {"help": "folder for what the query writes or keeps between runs"},
    "--opponent": {
        "help": "start from the last match against this opponent (default: the first by name)"
    },
    "--venue": {"help": "play at this venue"},
    "--month": {"type": int, "help": "play in this month, 1 to 12"},
    "--weekend": {"action": BooleanOptionalAction, "help": "play on a weekend, or not"},
    "--csv": {"action": "store_true", "help": "write CSV instead of Parquet"},
    "--snapshot": {"help": "read this snapshot if the data folder does not exist"},
    "--model": {"help": "use this saved model instead of training one"},
    "--competition": {
        "action": "append",
        "help": "select this competition; may be repeated",
    },
    "--start": {"type": date.fromisoformat, "help": "first day of the period"},
    "--end": {"type": date.fromisoformat, "help": "last day of the period"},
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many new files at a time",
    },
    **dict.fromkeys(
        ("orders", "products", "tickets", "concessions", "shop", "requests"),
        {"help": "folder that their Parquet files are added to"},
    ),
}

_SELECTION_ARGUMENTS = ("--competition", "--start", "--end")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _build_calendar(args: Namespace) -> Calendar:
    return Calendar(*args.calendar or ())


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.competition, args.start, args.end)


def _read_input_stream(
    spark: SparkSession, args: Namespace, input_name: str, columns: schemas.Columns
) -> DataFrame:
    require_append_only(spark, getattr(args, input_name), args.store, input_name)
    return read_table_stream(
        spark, getattr(args, input_name), columns, args.files_per_batch
    )


@_register_command("extract", "deliveries", "--sources", "--report")
def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """count the files and bytes available from the sources"""
    return extract(
        open_tree(spark, args.deliveries), args.sources, report=args.report
    ).totals()


@_register_command("load", "deliveries", "lake", "--sources", "--report", "--rescan")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """load new and changed files into the data lake"""
    entries = load(
        open_tree(spark, args.deliveries),
        args.sources,
        args.lake,
        args.report,
        args.rescan,
    )
    return entries.groupBy("outcome").count()


@_register_command("stage", "lake", "staging", "--csv", "--new-only")
def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """build the twelve staging tables from the data lake"""
    if args.new_only and args.csv:
        raise ValueError("--csv needs a full run")
    if args.new_only:
        stage_new(open_lake(spark, args.lake), args.staging)
    else:
        stage(open_lake(spark, args.lake), args.staging, args.csv)
    return control_totals(Staging(spark, args.staging).tables())


@_register_command("transform", "staging", "warehouse", "--calendar")
def _transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """build the warehouse from the staging tables"""
    return compute_control_totals(
        transform(Staging(spark, args.staging), args.warehouse, _build_calendar(args))
    )


@_register_command("refresh", "deliveries", "root", "--sources", "--calendar")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """run the daily pipeline: load, stage and transform"""
    return compute_control_totals(
        refresh(
            open_tree(spark, args.deliveries),
            args.sources,
            args.root,
            _build_calendar(args),
        )
    )


@_register_command("export", "data", "target", "--detail", "--calendar")
def _export(spark: SparkSession, args: Namespace) -> None:
    """export match revenue, matches and the calendar as CSV files"""
    publish.export_spreadsheets(
        open_star(spark, args.data, _build_calendar(args)), args.target, args.detail
    )


@_register_command("publish", "data", "target")
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """snapshot match revenue and its model to serve reports and what-if queries without the fact tables"""
    return job_queries.publish_report_snapshot(spark, args.data, args.target)


@_register_command("brief", "data", *_SELECTION_ARGUMENTS)
def _brief(spark: SparkSession, args: Namespace) -> DataFrame:
    """summarize the KPIs for the selected competitions and date range as text"""
    return report_queries.selection_brief(
        spark, args.data, {"selected": _build_selection(args)}
    )


@_register_command(
    "what-if",
    "data",
    "--model",
    "--opponent",
    "--competition",
    "--venue",
    "--month",
    "--weekend",
)
def _what_if(spark: SparkSession, args: Namespace) -> DataFrame:
    """predict the revenue of a hypothetical match for each given competition"""
    questions = {
        competition
        or "asked": Question(
            args.opponent, competition, args.venue, args.month, args.weekend
        )
        for competition in args.competition or [None]
    }
    return forecast_queries.ask_what_if(spark, args.data, questions, args.model)


@_register_command("superseded", "folder")
def _superseded(spark: SparkSession, args: Namespace) -> DataFrame:
    """list superseded layers, which new readers do not need and which can be deleted with their markers"""
    return labels(spark, "layer", Layers(spark, args.folder).superseded())


@_register_command("snapshot", "data", "target")
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """snapshot the tables required by the revenue reports"""
    publish.write_snapshot(open_star(spark, args.data), args.target)


@_register_command("train", "data", "model")
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """evaluate, fit and save the revenue model"""
    return forecast_queries.train_revenue_model(spark, args.data, args.model)


@_register_command("archive-logs", "logs", "target")
def _archive_logs(spark: SparkSession, args: Namespace) -> None:
    """archive log lines by date"""
    logs.archive(
        logs.parse_dated_lines(open_tree(spark, args.logs).lines("**.log")), args.target
    )


@_register_command(
    "query",
    "name",
    "data",
    "--snapshot",
    "--model",
    "--requests",
    "--out",
    "--calendar",
    *_SELECTION_ARGUMENTS,
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a report, audit or forecast"""
    query = QUERIES[args.name]
    path_options = {"model_dir": args.model, "requests": args.requests, "out": args.out}
    options = {name: value for name, value in path_options.items() if value}
    if args.calendar:
        options["calendar"] = _build_calendar(args)
    if (selection := _build_selection(args)) != Selection():
        accepts_selections = "selections" in signature(query).parameters
        options |= (
            {"selections": {"selected": selection}}
            if accepts_selections
            else {"selection": selection}
        )
    if unsupported := options.keys() - signature(query).parameters.keys():
        raise ValueError(f"{args.name} takes no {' and no '.join(sorted(unsupported))}")
    data_dir = (
        StoredStar.live_or_snapshot(spark, args.data, args.snapshot).root
        if args.snapshot
        else args.data
    )
    return query(spark, data_dir, **options)


@_register_command("merge", "staging", "store")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """upsert newly staged transactions into stored latest-version tables"""
    if is_streaming_store(spark, args.store):
        raise ValueError(f"{args.store} is kept by a stream")
    staging = Staging(spark, args.staging)
    for table in schemas.TRANSACTION_TABLES:
        open_latest_table(spark, args.store, table).merge(staging.rows(table))


@_register_command("stream-exports", "lake", "store", "--files-per-batch")
def _stream_exports(spark: SparkSession, args: Namespace) -> None:
    """upsert newly landed exports into stored latest-version tables"""
    upsert_exports(open_lake(spark, args.lake), args.store, args.files_per_batch)


@_register_command(
    "stream-deliveries", "deliveries", "root", "--sources", "--files-per-batch"
)
def _stream_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """ingest new archives into the data lake and staging tables"""
    deliveries = open_tree(spark, args.deliveries)
    return control_totals(
        ingest_deliveries(deliveries, args.sources, args.root, args.files_per_batch)
    )


@_register_command(
    "stream-revenue", "tickets", "products", "store", "--files-per-batch"
)
def _stream_revenue(spark: SparkSession, args: Namespace) -> DataFrame:
    """incrementally update ticket revenue per match"""
    tickets = _read_input_stream(spark, args, "tickets", schemas.TICKETS.columns)
    products = _read_input_stream(spark, args, "products", schemas.PRODUCTS.columns)
    return maintain_ticket_revenue(tickets, products, args.store)


@_register_command(
    "stream-concessions", "concessions", "data", "store", "--files-per-batch"
)
def _stream_concessions(spark: SparkSession, args: Namespace) -> DataFrame:
    """incrementally update daily concession revenue"""
    transactions = _read_input_stream(
        spark, args, "concessions", schemas.CONCESSIONS.columns
    )
    return maintain_concession_totals(
        transactions, open_star(spark, args.data).schedule, args.store
    )


@_register_command(
    "stream-customers", "orders", "concessions", "shop", "store", "--files-per-batch"
)
def _stream_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """incrementally update the customer dimension"""
    feeds = {
        "orders": schemas.ORDERS,
        "concessions": schemas.CONCESSIONS,
        "shop": schemas.SHOP,
    }
    orders, *pos_streams = (
        _read_input_stream(spark, args, name, table.columns)
        for name, table in feeds.items()
    )
    return maintain_customers(orders, pos_streams, args.store)


@_register_command("stream-what-if", "requests", "model", "store", "--files-per-batch")
def _stream_what_if(spark: SparkSession, args: Namespace) -> DataFrame:
    """score new what-if requests"""
    requests = _read_input_stream(spark, args, "requests", schemas.SCENARIO_REQUESTS)
    return score_request_stream(requests, RevenueModel(spark, args.model), args.store)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gatetake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--save",
            help="write the whole result as a Parquet table instead of showing its top",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--master", help="Spark master URL, where spark-submit does not set one"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    console_handler = logging.StreamHandler()
    console_handler.setFormatter(log_formatter())
    logging.basicConfig(handlers=[console_handler])
    logging.getLogger("gatetake").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result = args.run(spark, args)
        if result is not None and args.save:
            write_parquet(result, args.save)
        elif result is not None:
            result.show(50, truncate=False)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    finally:
        release_scratch(spark)
    return 0

"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from ridelake import plans
from ridelake.jobs import (
    Lake,
    adhoc,
    compaction,
    gold,
    incremental,
    landing,
    medallion,
    nightly,
    release,
    silver,
    trips,
    weather,
)
from ridelake.jobs.nightly_files import NightlyFiles
from ridelake.jobs.stages import MissingPartitionError
from ridelake.jobs.star import StarSchema
from ridelake.plans.core.cleaning import silver_table
from ridelake.plans.quality.bronze_audit import summarize_layer_files
from ridelake.plans.quality.data_tests import check_models
from ridelake.session import batched_listing, build_session
from ridelake.sources.bronze import read_lines, drop_corrupt_records, scan_documents
from ridelake.sources.feeds import BIKES, FEEDS, GPS, TAPS
from ridelake.sources.schemas import INPUT_TABLES, to_ddl, read_input
from ridelake.sources.tables import publish
from ridelake.sources.trips import read_database
from ridelake.streaming import bikes, fleet, incidents, ingest, rail
from ridelake.streaming.runner import (
    RewrittenTableError,
    read_table_stream,
    read_parquet_stream,
)

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_FEEDS = {feed.name: feed for feed in FEEDS}

# Parsers for model parameter values, keyed by annotated type. Lists are comma-separated.
_TYPE_PARSERS = {
    date: date.fromisoformat,
    int: int,
    float: float,
    Sequence[str]: lambda text: text.split(","),
}

# Streaming jobs that maintain a live table from a Silver table.
_LIVE_JOBS = {
    "fleet-positions": (GPS, fleet.start_fleet_positions),
    "line-monitor": (GPS, fleet.start_line_monitor),
    "delay-incidents": (GPS, incidents.start_delay_incidents),
    "hourly-demand": (TAPS, rail.start_hourly_demand),
    "entry-exit-match": (TAPS, rail.start_entry_exit_match),
    "bike-gauge": (BIKES, bikes.start_bike_gauge),
}


def discover_models() -> dict[str, Callable[..., DataFrame]]:
    """Return model entry points by name: public functions taking ``(spark, data_dir, ...)``, excluding loaders."""
    models = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith(
                ("_", "load_")
            )
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                models[name] = function
    return models


_OPTIONS = {
    "--bronze": {"required": True, "help": "the Bronze folder"},
    "--silver": {"required": True, "help": "the Silver folder"},
    "--gold": {"required": True, "help": "the Gold folder"},
    "--data": {
        "required": True,
        "help": "a folder of input tables, each stored as <name>.parquet",
    },
    "--live": {"required": True, "help": "the folder of the live tables"},
    "--checkpoint": {
        "required": True,
        "help": "this job's own folder for its progress and state",
    },
    "--day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a date, as YYYY-MM-DD",
    },
    "--salt-file": {
        "required": True,
        "type": Path,
        "help": "a local file that holds the secret salt",
    },
    "--vehicles": {"help": "the fleet register as Parquet (default: the built-in one)"},
    "--feed": {"choices": _FEEDS, "default": GPS.name},
    "--feeds": {"choices": _FEEDS, "nargs": "+", "default": [GPS.name, TAPS.name]},
    "--json-lines": {
        "action": "store_true",
        "help": "Bronze holds the files of the land commands",
    },
    "--keep-rejects": {
        "action": "store_true",
        "help": "also quarantine the records that the rules drop",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an unreadable file or record",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted values may hold line breaks",
    },
    "--date-partitions": {
        "action": "store_true",
        "help": "the layer holds tables, not Bronze folders",
    },
    "--max-rows": {
        "type": int,
        "default": 1_000_000,
        "help": "the most rows that a file may hold",
    },
    "--lines-from": {
        "choices": _FEEDS,
        "nargs": "*",
        "default": [BIKES.name],
        "help": "feeds that land as JSON lines",
    },
    "--jdbc-url": {"required": True, "help": "the ticketing database"},
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "days from here on get a connection each",
    },
    "--interval": {
        "help": "keep running at this pace, e.g. '30 seconds' (default: catch up and end)"
    },
    "--output": {"help": "store the result in this folder, under the model's name"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the model",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "folder": {},
    "query": {},
    "job": {"choices": _LIVE_JOBS},
    "name": {
        "choices": sorted(discover_models()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_command("land-gps", "--data", "--bronze")
def _land_gps(spark: SparkSession, args: Arguments) -> None:
    """Land the gps_readings table in Bronze."""
    landing.land_readings(read_input(spark, args.data, GPS.input_table), args.bronze)


@_command("land-bikes", "--data", "--bronze")
def _land_bikes(spark: SparkSession, args: Arguments) -> None:
    """Land the bike_readings table in Bronze."""
    landing.land_bike_readings(
        read_input(spark, args.data, BIKES.input_table), args.bronze
    )


@_command("land-weather", "--data", "--bronze")
def _land_weather(spark: SparkSession, args: Arguments) -> None:
    """Land the weather table in Bronze."""
    weather.land_weather_responses(read_input(spark, args.data, "weather"), args.bronze)


@_command("land-taps", "--data", "--bronze", "--salt-file")
def _land_taps(spark: SparkSession, args: Arguments) -> None:
    """Pseudonymize the gate_buffer table and land it in Bronze."""
    landing.land_taps(
        read_input(spark, args.data, "gate_buffer"),
        args.bronze,
        args.salt_file.read_text().strip(),
    )


@_command("extract-trips", "--jdbc-url", "--bronze", "--since", "--day")
def _extract_trips(spark: SparkSession, args: Arguments) -> None:
    """Extract new service days, up to the given day, from the ticketing database to Bronze CSV."""
    trips.extract_trips(
        read_database(spark, args.jdbc_url, "trips", args.since, args.day),
        args.bronze,
        args.day,
    )


@_command(
    "clean",
    "--bronze",
    "--silver",
    "--vehicles",
    "--feeds",
    "--json-lines",
    "--keep-rejects",
    "--strict",
)
def _clean(spark: SparkSession, args: Arguments) -> None:
    """Rebuild Silver from the Bronze JSON files."""
    feeds = [_FEEDS[name] for name in args.feeds]
    vehicles = _read_vehicles(spark, args)
    report = silver.clean_bronze(
        spark,
        args.bronze,
        args.silver,
        vehicles,
        feeds,
        args.json_lines,
        args.keep_rejects,
        args.strict,
    )
    report.to_frame(spark).show()


@_command("clean-trips", "--bronze", "--silver", "--multiline")
def _clean_trips(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the Silver trips from the Bronze CSV files."""
    trips.clean_trip_files(spark, args.bronze, args.silver, args.multiline)


@_command("clean-weather", "--bronze", "--silver")
def _clean_weather(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the hourly weather table from the Bronze JSON files."""
    weather.clean_weather_files(spark, args.bronze, args.silver)


@_command("merge-trips", "--data", "--silver")
def _merge_trips(spark: SparkSession, args: Arguments) -> None:
    """Merge the trip_changes table into the Silver trips."""
    trips.merge_changes(read_input(spark, args.data, "trip_changes"), args.silver)


@_command("line-service", "--data", "--gold", "--rows")
def _line_service(spark: SparkSession, args: Arguments) -> None:
    """Write each line's daily punctuality, passengers and headway from the corrected trips."""
    trips.line_service_daily(spark, args.data, args.gold).show(args.rows)


@_command("build", "--silver", "--gold")
def _build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild both marts from Silver and list the models."""
    gold.build_gold(spark, args.silver, args.gold)
    gold.describe_models(spark).show(truncate=False)


@_command("build-star", "--data", "--silver", "--gold", "--day")
def _build_star(spark: SparkSession, args: Arguments) -> int:
    """Rebuild all facts, marts and dimensions from Silver as of the given day. Exit with status 1 on duplicate keys."""
    timetable, vehicles, stops = (
        read_input(spark, args.data, name)
        for name in ("timetable", "vehicles", "stops")
    )
    report = StarSchema(args.silver, args.gold, timetable).build(
        vehicles, stops, args.day
    )
    report.to_frame(spark).show(truncate=False)
    return 0 if report.passed else 1


@_command("refresh-facts", "--data", "--silver", "--gold")
def _refresh_facts(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the daily fact partitions whose Silver data changed since their last refresh."""
    StarSchema(
        args.silver, args.gold, read_input(spark, args.data, "timetable")
    ).refresh_facts()


@_command("test", "--silver", "--gold")
def _test(spark: SparkSession, args: Arguments) -> int:
    """Run the data tests. Exit with status 1 if any test fails."""
    report = check_models(gold.register_model_views(spark, args.silver, args.gold))
    report.to_frame(spark).show(len(report.results), truncate=False)
    return 0 if report.passed else 1


@_command("release", "--silver", "--gold", "--rows")
def _release(spark: SparkSession, args: Arguments) -> None:
    """Rebuild only the daily mart partitions that pass their data tests."""
    for mart in gold.MARTS:
        release.release_days(mart, mart.staged(spark, args.silver), args.gold).show(
            args.rows, truncate=False
        )


@_command(
    "run", "--bronze", "--silver", "--gold", "--vehicles", "--json-lines", "--rows"
)
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the pipeline end to end: Bronze, Silver, Gold, data tests and reports."""
    result = medallion.run_medallion(
        spark, _lake_from_args(args), _read_vehicles(spark, args), args.json_lines
    )
    result.daily_summary().orderBy("data", ascending=False).show(args.rows)


@_command("nightly", "--data", "--bronze", "--silver", "--gold", "--day")
def _nightly(spark: SparkSession, args: Arguments) -> None:
    """Run or resume the nightly batch for a day from decoded tables. Exit with status 1 if no data landed."""
    nightly.NightlyBatch.from_folder(spark, args.data, _lake_from_args(args)).run(
        args.day
    )


@_command(
    "nightly-files",
    "--data",
    "--bronze",
    "--silver",
    "--gold",
    "--day",
    "--vehicles",
    "--lines-from",
)
def _nightly_files(spark: SparkSession, args: Arguments) -> None:
    """Process all new Bronze files through Silver into the marts and facts. Exit with status 1 if a day is missing."""
    timetable = read_input(spark, args.data, "timetable")
    NightlyFiles(
        _lake_from_args(args), timetable, _read_vehicles(spark, args), args.lines_from
    ).run(args.day)


@_command(
    "refresh", "--bronze", "--silver", "--gold", "--day", "--vehicles", "--json-lines"
)
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge the files that landed on the given day into Silver and rebuild the affected mart partitions."""
    incremental.refresh_from_bronze(
        spark,
        _lake_from_args(args),
        args.day,
        _read_vehicles(spark, args),
        args.json_lines,
    )


@_command(
    "reprocess", "--bronze", "--silver", "--day", "--feed", "--vehicles", "--json-lines"
)
def _reprocess(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one date partition of a Silver table from a full scan of Bronze."""
    feed = _FEEDS[args.feed]
    if args.json_lines:
        records = read_lines(spark, args.bronze, feed)
    else:
        records = drop_corrupt_records(scan_documents(spark, args.bronze, feed))
    silver.write_silver_day(
        records, feed, args.day, args.silver, _read_vehicles(spark, args)
    )


@_command("compact", "folder", "--max-rows")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files in each partition of a stored table."""
    compacted_partitions = compaction.compact(
        compaction.load_stored_table(spark, args.folder), args.max_rows
    )
    logger.info("Compacted %d partitions of %s", len(compacted_partitions), args.folder)


@_command("inventory", "folder", "--date-partitions", "--rows")
def _inventory(spark: SparkSession, args: Arguments) -> None:
    """Count a layer's files and bytes per source and day."""
    summarize_layer_files(spark, args.folder, args.date_partitions).orderBy(
        "source", "day"
    ).show(args.rows, truncate=False)


@_command("tables", "--gold")
def _tables(spark: SparkSession, args: Arguments) -> None:
    """List the Gold tables."""
    print(*adhoc.list_gold_tables(spark, args.gold), sep="\n")


@_command("sql", "query", "--gold", "--rows")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a query on the Gold tables."""
    adhoc.query_gold(spark, args.gold, args.query).show(args.rows, truncate=False)


@_command("model", "name", "--data", "--set", "--output", "--rows")
def _model(spark: SparkSession, args: Arguments) -> None:
    """Compute one model, report or forecast."""
    model = discover_models()[args.name]
    compute = partial(model, spark, args.data, **_parse_model_params(model, args.set))
    if "gold_dir" in inspect.signature(model).parameters:
        result_df = compute(gold_dir=args.output)
    else:
        result_df = (
            publish(compute(), args.name, args.output) if args.output else compute()
        )
    result_df.show(args.rows, truncate=False)


@_command(
    "stream-silver",
    "--bronze",
    "--silver",
    "--checkpoint",
    "--feed",
    "--vehicles",
    "--interval",
)
def _stream_silver(spark: SparkSession, args: Arguments) -> None:
    """Clean Bronze documents into Silver as they land."""
    feed = _FEEDS[args.feed]
    vehicles = _read_vehicles(spark, args)
    ingest.ingest_skipped_files(spark, args.bronze, args.silver, feed, vehicles)
    query = ingest.start_silver_stream(
        spark, args.bronze, args.silver, args.checkpoint, feed, vehicles, args.interval
    )
    query.awaitTermination()


@_command("stream-dedup", "folder", "--live", "--checkpoint", "--interval")
def _stream_dedup(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate resent taps in raw Parquet files as they arrive in a directory."""
    raw_taps = read_parquet_stream(spark, args.folder, INPUT_TABLES[TAPS.input_table])
    ingest.start_tap_dedup(
        raw_taps, args.live, args.checkpoint, args.interval
    ).awaitTermination()


@_command("stream-live", "job", "--silver", "--live", "--checkpoint", "--interval")
def _stream_live(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table up to date from the rows appended to Silver. Fail if Silver has been rewritten."""
    feed, start_job = _LIVE_JOBS[args.job]
    silver_stream = read_table_stream(
        silver_table(spark, args.silver, feed), args.checkpoint
    )
    start_job(
        silver_stream, args.live, args.checkpoint, args.interval
    ).awaitTermination()


def _parse_model_params(
    model: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` settings into keyword arguments using the model's type hints."""
    type_hints = get_type_hints(model)
    param_names = list(inspect.signature(model).parameters)[2:]
    kwargs = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in param_names:
            raise SystemExit(
                f"{model.__name__} has no parameter {name}. It has: {', '.join(param_names) or 'none'}."
            )
        kwargs[name] = _TYPE_PARSERS.get(type_hints[name], str)(value)
    return kwargs


def _lake_from_args(args: Arguments) -> Lake:
    return Lake(args.bronze, args.silver, args.gold)


def _read_vehicles(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        spark.read.schema(to_ddl(INPUT_TABLES["vehicles"])).parquet(args.vehicles)
        if args.vehicles
        else None
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="ridelake", description="A lakehouse for bus, rail and bike data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridelake").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with batched_listing(spark):
            return args.run(spark, args) or 0
    except (MissingPartitionError, RewrittenTableError) as error:
        logger.error("%s", error)
        return 1

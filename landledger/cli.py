"""Command-line interface for running jobs and queries. See ``python -m landledger --help``."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landledger import scratch, session
from landledger.plans import (
    backfill,
    chain,
    database_load,
    editions,
    history,
    ingest,
    overlay,
    publish,
)
from landledger.sources import database
from landledger.sources.dashboard_database import DashboardDatabase
from landledger.sources.site import Site
from landledger.sources.store import HISTORY_TABLES, LAYOUTS, Store
from landledger.sources.table import Table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    for report in args.command(spark or session.start(), args):
        report.show(args.show, truncate=40)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Ingest the requested source polygons into periods, staging and pieces."""
    store = _store(spark, args)
    source = _read_source(store, args)
    return [
        ingest.run_ingest(_read_requests(store, args), source, store, force=args.force)
    ]


def _overlay(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Clip the requested pieces to their zones and append the facts."""
    store = _store(spark, args)
    return [overlay.run_overlay(_read_requests(store, args), store)]


def _publish(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Write the dashboard files for datasets with added or removed facts."""
    store = _store(spark, args, HISTORY_TABLES)
    site = Site(spark, args.site)
    return [publish.run_publish(store, site, force=args.force)]


def _run(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Ingest, overlay and publish."""
    store = _store(spark, args)
    source = _read_source(store, args)
    site = Site(spark, args.site)
    return chain.run_pipeline(_read_requests(store, args), source, store, site)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Rebuild the biomes and years whose source rows have changed."""
    store = _store(spark, args)
    return [chain.refresh(store.read("source_polygons"), store)]


def _continue(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Resume from existing history, load the missing requested years and publish everything."""
    existing = Store(spark, args.inputs or args.store)
    site = Site(spark, args.site)
    requests = _read_requests(existing, args)
    source = _read_source(existing, args)
    return history.continue_history(existing, requests, source, args.store, site)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Roll back one load from the fact table and republish the affected datasets."""
    store = _store(spark, args, HISTORY_TABLES)
    site = Site(spark, args.site)
    return [history.roll_back(store, site, args.created_at)]


def _merge(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Write a new fact table in which the current map replaces the requested years and layers."""
    store = _store(spark, args, HISTORY_TABLES)
    target = Table(spark, args.into, LAYOUTS["features"])
    rebuilt = editions.merge_map_edition(
        _read_requests(store, args), _read_source(store, args), store, target
    )
    return [rebuilt.rows.groupBy("id_period", "id_data_class").count()]


def _reclip(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Recompute the facts for zones whose boundaries have changed."""
    store = _store(spark, args, HISTORY_TABLES)
    previous_zones = spark.read.parquet(args.earlier_zones)
    editions.reclip_zones(store, previous_zones)
    return [editions.find_changed_zones(previous_zones, store.read("loinames"))]


def _backfill(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Add missing zones to the datasets and backfill their history."""
    return [
        backfill.backfill_zones(
            _store(spark, args, [*HISTORY_TABLES, "data_loi_loinames"])
        )
    ]


def _load_database(
    spark: SparkSession, args: argparse.Namespace
) -> Sequence[DataFrame]:
    """Insert the requested periods and facts into the dashboard's database."""
    store = Store(spark, args.store)
    tables = _parse_key_values(args.dashboard_table)
    target = DashboardDatabase(
        spark, args.dashboard_url, tables, args.dashboard_properties, args.shape_sql
    )
    return [
        database_load.load_database(
            _read_requests(store, args), _read_source(store, args), target
        )
    ]


def _query(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Run one of the built-in queries."""
    result = args.query(spark, args.store)
    if not args.out:
        return [result]
    result.write.parquet(args.out)
    return []


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"landledger.queries.{module}"), function
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"no such query: {error}") from error


def _parse_key_values(entries: Iterable[str]) -> dict[str, str]:
    split_entries = (
        entry.partition("=") for entry in entries if not entry.startswith("#")
    )
    return {key.strip(): value.strip() for key, sep, value in split_entries if sep}


def _read_properties(path: str) -> dict[str, str]:
    """Read a ``key=value`` file. Using a file keeps credentials out of URLs and process lists."""
    return _parse_key_values(Path(path).read_text().splitlines())


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_PROPERTIES_ARG_SPEC = {
    "type": _read_properties,
    "default": {},
    "help": "a file with the JDBC login and so on",
}
_ARGUMENTS = {
    "query": {
        "type": _resolve_query,
        "help": "module and function, such as sizes.size_quantiles",
    },
    "--store": {"required": True, "help": "the folder of the tables"},
    "--inputs": {
        "help": "another store with the input tables and the history to start from"
    },
    "--request": {
        "type": int,
        "action": "append",
        "help": "a request to run; by default all",
    },
    "--jdbc-url": {
        "help": "read the source from databases, such as jdbc:postgresql:{db_name}"
    },
    "--jdbc-table": {
        "default": "{consolidated_data}",
        "help": "the table or subquery in each",
    },
    "--jdbc-properties": _PROPERTIES_ARG_SPEC,
    "--dashboard-url": {
        "required": True,
        "help": "the JDBC URL of the dashboard's database",
    },
    "--dashboard-properties": _PROPERTIES_ARG_SPEC,
    "--dashboard-table": {
        "action": "append",
        "default": [],
        "help": "such as periods=period",
    },
    "--shape-sql": {"default": "{}", "help": "such as ST_GeomFromWKB({}, 4674)"},
    "--created-at": {
        "required": True,
        "type": _parse_timestamp,
        "help": "the load's time, by default UTC",
    },
    "--into": {"required": True, "help": "a new folder for the merged fact table"},
    "--earlier-zones": {
        "required": True,
        "help": "the table loinames as the facts were clipped",
    },
    "--site": {"required": True, "help": "the folder of the dashboard's files"},
    "--force": {"action": "store_true", "help": "also redo what is up to date"},
    "--out": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--show": {"type": int, "default": 50, "help": "how many rows of a result to show"},
}
_SOURCE_ARGS = ["--request", "--jdbc-url", "--jdbc-table", "--jdbc-properties"]
_DASHBOARD_ARGS = [
    "--dashboard-url",
    "--dashboard-properties",
    "--dashboard-table",
    "--shape-sql",
]
_COMMANDS = {
    "ingest": (_ingest, ["--inputs", *_SOURCE_ARGS, "--force"]),
    "overlay": (_overlay, ["--inputs", "--request"]),
    "publish": (_publish, ["--inputs", "--site", "--force"]),
    "run": (_run, ["--inputs", *_SOURCE_ARGS, "--site"]),
    "refresh": (_refresh, ["--inputs"]),
    "continue": (_continue, ["--inputs", *_SOURCE_ARGS, "--site"]),
    "rollback": (_rollback, ["--inputs", "--site", "--created-at"]),
    "merge": (_merge, ["--inputs", *_SOURCE_ARGS, "--into"]),
    "reclip": (_reclip, ["--inputs", "--earlier-zones"]),
    "backfill": (_backfill, ["--inputs"]),
    "load-database": (_load_database, [*_SOURCE_ARGS, *_DASHBOARD_ARGS]),
    "query": (_query, ["query", "--out"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landledger")
    commands = parser.add_subparsers(required=True)
    for name, (command, arguments) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in ["--store", *arguments, "--show"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _store(
    spark: SparkSession,
    args: argparse.Namespace,
    tables_to_copy: Sequence[str] = ("periods",),
) -> Store:
    """Open the store, copying any missing ``tables_to_copy`` from ``--inputs`` if it is set."""
    if args.inputs:
        return Store(spark, args.inputs).branch(copy=tables_to_copy, root=args.store)
    return Store(spark, args.store)


def _read_source(store: Store, args: argparse.Namespace) -> DataFrame:
    if not args.jdbc_url:
        return store.read("source_polygons")
    template = database.SourceDatabase(
        args.jdbc_url, args.jdbc_table, args.jdbc_properties
    )
    return scratch.materialize(
        database.read_requested(_read_requests(store, args), template)
    )


def _read_requests(store: Store, args: argparse.Namespace) -> DataFrame:
    requests = store.read("run_requests")
    return (
        requests.where(col("request_id").isin(args.request))
        if args.request
        else requests
    )

"""Run the adverse-event report jobs from the command line."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from medsift.jobs import case_table, monthly_archive, signal_refresh
from medsift.jobs.batch import run_batch
from medsift.jobs.chunks import CHUNK_SIZE, deliver_chunks, split_exports
from medsift.jobs.curation import CURATED_CASES, CURATED_SIGNALS, run_curation
from medsift.jobs.full_run import run_full_pipeline
from medsift.jobs.ingest import QUARANTINE, load_by_header, load_strict, load_permissive
from medsift.jobs.periodic_summary import run_summary
from medsift.jobs.published import list_indicators
from medsift.operators.csv_checks import check_headers
from medsift.operators.indicators import BATCH_INDICATORS, INDICATOR_NAMES
from medsift.plans import all_queries
from medsift.session import build_session
from medsift.sources.csv_records import read_records
from medsift.sources.csv_reports import export_reports
from medsift.sources.store import ConnectorStore, FolderStore, Store, UnknownCollection
from medsift.sources.tables import (
    read_all_reports,
    read_feed,
    read_feed_stream,
    history,
)
from medsift.streaming.indicators import watch_folder
from medsift.streaming.monitors import MONITORS
from medsift.streaming.runner import LIVE, StreamSettings, await_queries

log = logging.getLogger(__name__)

_OPTIONS = {
    "--input": {"required": True, "help": "a headered CSV file or a folder of them"},
    "--store": {
        "required": True,
        "help": "the folder for collections and stream checkpoints",
    },
    "--staging": {
        "required": True,
        "help": "the folder where chunks wait for delivery",
    },
    "--watched": {"required": True, "help": "the folder that the stream reads"},
    "--chunk-size": {"type": int, "default": CHUNK_SIZE, "help": "records per chunk"},
    "--chunks": {"type": int, "help": "deliver only this many chunks"},
    "--interval": {"default": LIVE.interval, "help": "the time between micro-batches"},
    "--files-per-batch": {"type": int, "default": 1, "help": "files per micro-batch"},
    "--catch-up": {"action": "store_true", "help": "process the waiting files and end"},
    "--keep-going": {
        "action": "store_true",
        "help": "log a failed save instead of stopping",
    },
    "--connector": {
        "help": "keep collections behind this Spark data source, not in --store"
    },
    "--option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "a connector option; {name} stands for the collection",
    },
    "--mode": {
        "choices": ["tolerant", "by-header", "strict"],
        "default": "tolerant",
        "help": "read columns by position, by name, or by position with a quarantine for faults",
    },
    "--load": {
        "required": True,
        "help": "a name for this feed, by which a repeat is recognised",
    },
    "--first-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "as YYYY-MM-DD",
    },
    "--last-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "included in the period",
    },
    "--superseded": {
        "action": "store_true",
        "help": "print the folders that are no longer used",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--data": {"required": True, "help": "the folder with the Parquet tables"},
    "collection": {"help": "the collection's name"},
    "table": {
        "choices": ["cases", "scores", "archive"],
        "help": "what to merge the feed into",
    },
    "monitors": {
        "nargs": "+",
        "choices": sorted(MONITORS),
        "metavar": "MONITOR",
        "help": "any of %(choices)s",
    },
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "see `queries`",
    },
}

# Views computed from stored collections at read time.
_MONITOR_VIEWS = {name: spec.result for name, spec in MONITORS.items()}
_MONITOR_VIEWS["current_cases"] = case_table.current_cases


def batch(spark: SparkSession, args: Namespace) -> bool:
    """Compute and save the eleven batch indicators."""
    return not run_batch(args.input, _create_store(spark, args)).failed


def stream(spark: SparkSession, args: Namespace) -> bool:
    """Watch a folder and keep the four running indicators up to date."""
    store = _create_store(spark, args)
    watch_folder(
        args.watched,
        store,
        _build_stream_settings(args),
        args.files_per_batch,
        not args.keep_going,
    )
    return True


def monitor(spark: SparkSession, args: Namespace) -> bool:
    """Run alerts, archives and other streaming jobs on a growing feed table."""
    store = FolderStore(spark, args.store)
    inputs = history(spark, args.data), read_feed_stream(spark, args.data)
    query_groups = (
        MONITORS[name].start(*inputs, store, _build_stream_settings(args))
        for name in args.monitors
    )
    await_queries(*(stream_query for group in query_groups for stream_query in group))
    return True


def merge(spark: SparkSession, args: Namespace) -> bool:
    """Merge the feed into a stored table, initializing it from the history on the first run."""
    store = FolderStore(spark, args.store)
    history_df = history(spark, args.data)
    feed_df = read_feed(spark, args.data)
    if args.table == "cases":
        if not case_table.has_cases(store):
            case_table.load_cases(history_df, store)
        case_table.merge_cases(feed_df, store)
    elif args.table == "scores":
        if signal_refresh.PAIR_SCORES not in store:
            signal_refresh.initialize_scores(history_df, store)
        signal_refresh.merge_load(feed_df, store, args.load)
    else:
        archive_path = f"{store.root}/monthly_archive"
        if not monthly_archive.archive_exists(spark, archive_path):
            monthly_archive.create_archive(history_df, archive_path)
        monthly_archive.backfill(feed_df, archive_path, args.load)
    return True


def curate(spark: SparkSession, args: Namespace) -> bool:
    """Save deduplicated cases with canonical drug names, and the signals computed from them."""
    run_curation(read_all_reports(spark, args.data), _create_store(spark, args))
    return True


def summary(spark: SparkSession, args: Namespace) -> bool:
    """Save the per-manufacturer case summary for a reporting period."""
    run_summary(
        read_all_reports(spark, args.data),
        _create_store(spark, args),
        args.first_day,
        args.last_day,
    )
    return True


def split(spark: SparkSession, args: Namespace) -> bool:
    """Split CSV exports into chunk files."""
    manifest = split_exports(spark, args.input, args.staging, args.chunk_size)
    print(f"{manifest.count()} chunks staged in {args.staging}")
    return True


def deliver(spark: SparkSession, args: Namespace) -> bool:
    """Move staged chunks to the watched folder."""
    deliver_chunks(spark, args.staging, args.watched, args.chunks)
    return True


def run_all(spark: SparkSession, args: Namespace) -> bool:
    """Run the batch job, split, deliver and stream, then list the collections."""
    store = _create_store(spark, args)
    run_full_pipeline(args.input, args.staging, args.watched, store, args.chunk_size)
    list_indicators(store).show(truncate=False)
    return True


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Load CSV exports into a typed table."""
    store = FolderStore(spark, args.store)
    if args.mode == "strict":
        load_strict(read_records(spark, args.input), store)
        store.load(QUARANTINE).groupBy("reason").count().show()
    elif args.mode == "by-header":
        load_by_header(read_records(spark, args.input), store)
    else:
        load_permissive(args.input, store)
    return True


def export(spark: SparkSession, args: Namespace) -> bool:
    """Replace the store's CSV export of the history and print the folder that holds it."""
    print(export_reports(history(spark, args.data), f"{args.store}/exports"))
    return True


def headers(spark: SparkSession, args: Namespace) -> bool:
    """Print the files whose header does not match the schema, and fail if there are any."""
    invalid_headers = check_headers(read_records(spark, args.input)).filter(
        "NOT conforms"
    )
    invalid_headers.orderBy("file_name").show(args.rows, truncate=False)
    return invalid_headers.isEmpty()


def collections(spark: SparkSession, args: Namespace) -> bool:
    """List the collections in a store."""
    store = _create_store(spark, args)
    if isinstance(store, ConnectorStore):
        lines = store.names(
            [*INDICATOR_NAMES, *all_queries(), CURATED_CASES, CURATED_SIGNALS]
        )
    elif args.superseded:
        lines = [folder for name in store.names() for folder in store.superseded(name)]
    else:
        lines = store.names()
    for line in lines:
        print(line)
    return True


def show(spark: SparkSession, args: Namespace) -> bool:
    """Print a collection, an indicator sorted by rank, or a monitor's result."""
    store = _create_store(spark, args)
    name = args.collection
    if name in BATCH_INDICATORS:
        df = BATCH_INDICATORS[name].in_order(store.load(name))
    elif name in _MONITOR_VIEWS and isinstance(store, FolderStore):
        df = _MONITOR_VIEWS[name](store)
    else:
        df = store.load(name)
    df.show(args.rows, truncate=60)
    return True


def queries(spark: SparkSession, args: Namespace) -> bool:
    """List the named queries and what each returns."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name}: {query_fn.__doc__}")
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a named query over Parquet tables and save it as a collection of that name."""
    _create_store(spark, args).save(
        args.query, all_queries()[args.query](spark, args.data)
    )
    return True


_STORE_OPTIONS = ("--store", "--connector", "--option")
_STREAM_OPTIONS = ("--interval", "--files-per-batch", "--catch-up", "--keep-going")
_COMMANDS = {
    batch: ("--input", *_STORE_OPTIONS),
    stream: ("--watched", *_STORE_OPTIONS, *_STREAM_OPTIONS),
    monitor: ("monitors", "--data", "--store", "--interval", "--catch-up"),
    merge: ("table", "--data", "--store", "--load"),
    curate: ("--data", *_STORE_OPTIONS),
    summary: ("--data", *_STORE_OPTIONS, "--first-day", "--last-day"),
    split: ("--input", "--staging", "--chunk-size"),
    deliver: ("--staging", "--watched", "--chunks"),
    run_all: ("--input", "--staging", "--watched", *_STORE_OPTIONS, "--chunk-size"),
    ingest: ("--input", "--store", "--mode"),
    export: ("--data", "--store"),
    headers: ("--input", "--rows"),
    collections: (*_STORE_OPTIONS, "--superseded"),
    show: ("collection", *_STORE_OPTIONS, "--rows"),
    queries: (),
    query: ("query", "--data", *_STORE_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="medsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("medsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"medsift-{args.command.__name__}"
    )
    try:
        return 0 if args.command(spark, args) else 1
    except (AnalysisException, UnknownCollection) as error:
        log.error("%s", error)
        return 1


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(interval=None if args.catch_up else args.interval)


def _create_store(spark: SparkSession, args: Namespace) -> Store:
    if args.connector is None:
        return FolderStore(spark, args.store)
    options = dict(option.split("=", 1) for option in args.option or [])
    return ConnectorStore(spark, args.connector, options, f"{args.store}/_checkpoints")

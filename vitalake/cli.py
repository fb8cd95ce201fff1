"""Run the scheduled jobs on a lake, or a report, check or model on an exported dataset."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from vitalake.plans import followers, incremental, jobs, trial
from vitalake.plans.lake import INDICATOR_FEEDS, Lake
from vitalake.schemas import FEEDS
from vitalake.session import build_session
from vitalake.sources.landing import Landing
from vitalake.streaming.ingest import INGEST_PACE
from vitalake.streaming.runner import DEFAULT_INTERVAL, ONE_LOAD, Pace

_QUERY_PACKAGES = (
    "plans",
    "feeds",
    "maintenance",
    "streaming",
    "quality",
    "analytics",
    "models",
)

# Optional stream consumers and their default trigger settings.
_STREAM_CONSUMERS = {
    "latest-figures": (followers.latest_figures, followers.SMALL_BATCHES),
    "overdose-ledger": (followers.overdose_ledger, ONE_LOAD),
    "load-counts": (followers.load_counts, ONE_LOAD),
    "distinct-records": (followers.distinct_records, ONE_LOAD),
    "revision-alerts": (followers.revision_alerts, ONE_LOAD),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
    else:
        spark = build_session(args.master)
        _run_command(spark, args)
        if "base_path" in args:
            for folder, size in (
                Lake.open(spark, args.base_path).unused_folders().items()
            ):
                print(f"no longer used, {size} bytes: {folder}", file=sys.stderr)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"vitalake.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    def get_landing_zone(feed: str) -> Landing:
        return Lake.open(spark, args.base_path).landing(feed, packed=args.packed)

    def get_trigger(default: Pace) -> Pace:
        trigger = (
            Pace(args.max_files, args.max_bytes)
            if args.max_files or args.max_bytes
            else default
        )
        return trigger.repeating(args.every) if args.every else trigger

    match args.command:
        case "bronze":
            jobs.run_bronze(
                spark,
                args.base_path,
                args.feed,
                get_trigger(INGEST_PACE),
                landing=get_landing_zone(args.feed),
            )
        case "ingest-csv":
            landing_zone = Landing(args.landing_path, args.packed)
            jobs.run_csv_folder(
                spark,
                landing_zone,
                args.table_path,
                args.checkpoint_path,
                get_trigger(INGEST_PACE),
            )
        case "silver":
            jobs.run_silver(
                spark, args.base_path, args.database, args.feed, get_trigger(ONE_LOAD)
            )
        case "merge-day":
            jobs.show(jobs.merge_day(spark, args.base_path, args.database, args.day))
        case "silver-journalled":
            jobs.show(
                jobs.run_journalled_silver(
                    spark, args.base_path, args.database, args.feed
                )
            )
        case "withdraw":
            jobs.show(
                jobs.roll_back_load(
                    spark, args.base_path, args.database, args.feed, args.load
                )
            )
        case "refresh-touched":
            jobs.show(
                incremental.refresh_touched(
                    spark, args.base_path, args.database, args.run_number
                )
            )
        case "gold":
            jobs.show(jobs.run_gold(spark, args.base_path, args.database))
        case "refresh":
            jobs.show(jobs.refresh(spark, args.base_path, args.database, args.feeds))
        case "run-all":
            settings = {
                "clean_up": args.clean_up,
                "landings": {feed: get_landing_zone(feed) for feed in args.feeds},
            }
            jobs.show(
                jobs.run_all(
                    spark, args.base_path, args.database, args.feeds, **settings
                )
            )
        case "follow":
            consumer, default_trigger = _STREAM_CONSUMERS[args.name]
            jobs.show(
                consumer(Lake.open(spark, args.base_path), get_trigger(default_trigger))
            )
        case "export":
            trial.export(
                Lake.open(spark, args.base_path), args.data_dir, packed=args.packed
            )
        case "query" if args.output:
            available_queries()[args.name](spark, args.data_dir).write.parquet(
                args.output
            )
        case "query":
            available_queries()[args.name](spark, args.data_dir).show()


def _build_parser() -> argparse.ArgumentParser:
    session, lake, database, dataset, feed, csv_feed, feeds, trigger, files = (
        argparse.ArgumentParser(add_help=False) for _ in range(9)
    )
    session.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    lake.add_argument(
        "--base-path",
        required=True,
        help="the folder that holds the landed files and all tables",
    )
    database.add_argument(
        "--database",
        required=True,
        help="where the silver and gold tables are registered",
    )
    dataset.add_argument(
        "--data-dir",
        required=True,
        help="the exported dataset: one Parquet file or folder per table",
    )
    feed.add_argument("--feed", required=True, choices=FEEDS)
    csv_feed.add_argument("--feed", required=True, choices=INDICATOR_FEEDS)
    feeds.add_argument("--feeds", nargs="+", choices=FEEDS, default=FEEDS)
    files.add_argument(
        "--packed",
        action="store_true",
        help="the files land packed into Parquet (file_name, content)",
    )
    trigger.add_argument(
        "--every",
        nargs="?",
        const=DEFAULT_INTERVAL,
        help="keep running, by default every %(const)s",
    )
    batch_limits = trigger.add_mutually_exclusive_group()
    batch_limits.add_argument(
        "--max-files", type=int, help="the most files in one batch"
    )
    batch_limits.add_argument(
        "--max-bytes", type=int, help="the most bytes in one batch"
    )

    parser = argparse.ArgumentParser(prog="vitalake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=help_text, description=help_text, parents=[session, *parents]
        )

    add_command("bronze", "ingest a feed's new files", lake, feed, trigger, files)
    ingest_parser = add_command(
        "ingest-csv",
        "ingest the new files of any CSV folder into a typed table",
        trigger,
        files,
    )
    ingest_parser.add_argument(
        "--landing-path", required=True, help="the folder of CSV files"
    )
    ingest_parser.add_argument(
        "--table-path", required=True, help="the bronze table to append to"
    )
    ingest_parser.add_argument(
        "--checkpoint-path",
        required=True,
        help="where the schema and the progress are kept",
    )
    add_command(
        "silver", "merge a feed's new bronze rows", lake, database, feed, trigger
    )
    merge_parser = add_command(
        "merge-day", "merge one day's figures of both CSV feeds", lake, database
    )
    merge_parser.add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="the ingestion date, as YYYY-MM-DD",
    )
    add_command(
        "silver-journalled",
        "merge a feed's new rows so that they can be withdrawn",
        lake,
        database,
        csv_feed,
    )
    rollback_parser = add_command(
        "withdraw",
        "take a journalled load out of silver again",
        lake,
        database,
        csv_feed,
    )
    rollback_parser.add_argument(
        "--load", required=True, type=int, help="the load's number, from 1"
    )
    refresh_parser = add_command(
        "refresh-touched",
        "silver for both CSV feeds, then only their rows of gold",
        lake,
        database,
    )
    refresh_parser.add_argument(
        "--run-number",
        required=True,
        type=int,
        help="recorded in the gold rows that the run touches",
    )
    add_command("gold", "bring the gold tables up to date with silver", lake, database)
    add_command("refresh", "silver for several feeds, then gold", lake, database, feeds)
    run_all_parser = add_command(
        "run-all",
        "bronze, silver and gold for several feeds",
        lake,
        database,
        feeds,
        files,
    )
    run_all_parser.add_argument(
        "--clean-up",
        action="store_true",
        help="first give up the database, tables and checkpoints",
    )
    add_command(
        "follow", "run one of the optional streams on bronze", lake, trigger
    ).add_argument("name", choices=_STREAM_CONSUMERS)
    add_command(
        "export",
        "copy the lake into a new dataset for the queries",
        lake,
        dataset,
        files,
    )
    query_parser = add_command("query", "run a query on an exported dataset", dataset)
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    return parser

"""Command-line interface: ``python -m ledgersieve {detect,recover,ingest,query}``."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.config import Settings
from ledgersieve.plans.ingestion import ingest_feed
from ledgersieve.plans.screening import STAGES, OutdatedStageError, ScreeningRun
from ledgersieve.schemas import FEEDS, MissingColumnsError
from ledgersieve.session import build_session
from ledgersieve.sources.publication import Publisher
from ledgersieve.sources.store import Warehouse

QUERY_MODULES = (
    "screening",
    "deliveries",
    "features",
    "graph",
    "models",
    "runs",
    "investigations",
    "network",
    "estimates",
    "streams",
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    modules = [
        importlib.import_module(f"ledgersieve.queries.{name}") for name in QUERY_MODULES
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgersieve").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, MissingColumnsError, OutdatedStageError) as error:
        raise SystemExit(f"ledgersieve: error: {error}") from error


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    input_paths = (getattr(args, feed) for feed in FEEDS)
    job = ScreeningRun(
        spark, *input_paths, args.output, args.run_date, args.settings, args.single_file
    )
    if args.only == "publish":
        job.publish()
    elif args.only:
        job.run_stage(args.only)
    else:
        job.run(args.until, args.hold).show(truncate=False)
    if args.hold:
        draft, submission = job.draft(), job.submission
        submission.report(draft).show(truncate=False, vertical=True)
        print(f"The decisions are in {submission.file_path(draft)}")


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    rolled_back = Publisher(spark, args.output).recover()
    print(
        "An unfinished publication was rolled back."
        if rolled_back
        else "Nothing needed repair."
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.output)
    delivery = ingest_feed(warehouse, args.feed, args.path, args.settings.ledger)
    warehouse.table(f"{args.feed}_files").replace(delivery.report()).read().show(
        truncate=False
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = available_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _settings(path: str) -> Settings:
    try:
        return Settings().override(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgersieve", description="Find suspicious accounts in bank transfers."
    )
    subparsers = parser.add_subparsers(required=True)
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", required=True, help="folder for the stored tables"
    )
    common_parser.add_argument(
        "--settings",
        type=_settings,
        default=Settings(),
        help="TOML file of changed settings",
    )

    detect = subparsers.add_parser(
        "detect", parents=[common_parser], help="run or resume the screening job"
    )
    for feed in FEEDS:
        detect.add_argument(
            f"--{feed}",
            required=True,
            help="Parquet table, CSV file or folder of CSV files",
        )
    detect.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        help="names the decisions; default: today",
    )
    detect.add_argument(
        "--single-file",
        action="store_true",
        help="publish one CSV file, not a folder of parts",
    )
    mode_group = detect.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--until", choices=STAGES, default="decide", help="stop after this stage"
    )
    mode_group.add_argument(
        "--only",
        choices=[*STAGES, "publish"],
        help="take this step alone, from stored tables",
    )
    mode_group.add_argument(
        "--hold",
        action="store_true",
        help="leave file and report as a draft for the next run",
    )
    detect.set_defaults(run=_detect)

    recover = subparsers.add_parser(
        "recover", help="restore the outputs that a crash during publishing displaced"
    )
    recover.add_argument(
        "--output", required=True, help="folder of the published decisions"
    )
    recover.set_defaults(run=_recover)

    ingest = subparsers.add_parser(
        "ingest", parents=[common_parser], help="load one feed's CSV files"
    )
    ingest.add_argument("feed", choices=FEEDS)
    ingest.add_argument("path", help="CSV file or folder of CSV files")
    ingest.set_defaults(run=_ingest)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "data_dir", help="folder with a <table>.parquet for each input table"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    query.set_defaults(run=_query)
    return parser

"""Command-line arguments shared by multiple jobs."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from offerlake.operators.curation import DEFAULT_VOCABULARY, CurationVocabulary
from offerlake.operators.intake import LOOKBACK_DAYS
from offerlake.sources.history import HistoryTable
from offerlake.sources.zones import MissingDayError, Zone

Job = Callable[[SparkSession, Namespace], object]

_PATH_DESCRIPTIONS = {
    "listing-pages": "fetched result pages",
    "detail-pages": "fetched offer pages",
    "raw": "raw listings",
    "enriched": "enriched offers",
    "curated": "curated offers",
    "rejected": "curated rows that lie in the folder of another day",
    "lake": "folder for the raw, enriched, curated and rejected days",
    "models": "folder of the saved models",
    "data": "folder of input tables, each called <name>.parquet",
    "output": "folder for the job's results",
}


def positive(text: str) -> int:
    """Parse a command-line argument as a positive integer."""
    if int(text) < 1:
        raise ArgumentTypeError(f"must be at least 1, got {text}")
    return int(text)


def add_job(subparsers, name: str, job: Job, *path_options: str) -> ArgumentParser:
    """Add a subcommand with the required ``path_options``, using the docstring of ``job`` as its help text."""
    parser = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
    parser.set_defaults(job=job)
    for path in path_options:
        parser.add_argument(
            f"--{path}", required=True, metavar="PATH", help=_PATH_DESCRIPTIONS[path]
        )
    return parser


def add_history(parser: ArgumentParser) -> None:
    """Add the options used by ``history_table``."""
    parser.add_argument(
        "--history", required=True, metavar="NAMESPACE.TABLE", help="the history table"
    )
    parser.add_argument(
        "--history-location",
        metavar="PATH",
        help="its files; needed without a lasting catalog",
    )


def history_table(spark: SparkSession, args: Namespace) -> HistoryTable:
    """Open the history table specified on the command line."""
    return HistoryTable.open(spark, args.history, args.history_location)


def add_lookback(parser: ArgumentParser) -> None:
    """Add the ``--lookback`` option."""
    help_text = "days for which a loaded offer is skipped (default: %(default)s)"
    parser.add_argument(
        "--lookback",
        type=positive,
        default=LOOKBACK_DAYS,
        metavar="DAYS",
        help=help_text,
    )


def _load_wording(path: str) -> CurationVocabulary:
    try:
        return CurationVocabulary(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as exc:
        raise ArgumentTypeError(str(exc)) from exc


def add_wording(parser: ArgumentParser) -> None:
    """Add the ``--wording`` option, which loads a ``CurationVocabulary`` from a JSON file."""
    help_text = f"JSON object that replaces any of: {', '.join(field.name for field in fields(CurationVocabulary))}"
    parser.add_argument(
        "--wording",
        type=_load_wording,
        default=DEFAULT_VOCABULARY,
        metavar="FILE",
        help=help_text,
    )


def add_days(parser: ArgumentParser) -> None:
    """Add the arguments used by ``get_selected_days``."""
    parser.add_argument(
        "days",
        nargs="*",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="default: the latest",
    )
    parser.add_argument(
        "--all-days", action="store_true", help="every day of the input"
    )


def get_selected_days(args: Namespace, source: Zone) -> list[date]:
    """Return the requested partition dates of ``source``, defaulting to the latest."""
    available = source.days()
    if missing := sorted(set(args.days).difference(available)):
        raise MissingDayError(
            f"{source.path} has no data for {', '.join(map(str, missing))}"
        )
    return available if args.all_days else sorted(set(args.days)) or available[-1:]

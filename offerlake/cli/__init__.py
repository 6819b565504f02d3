"""Run a job on job-posting data. Its report is printed as one line of JSON."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Mapping, Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import SparkSession

from offerlake.cli import analysis, flow, streams
from offerlake.plans.migrate import MigrationError
from offerlake.session import build_session
from offerlake.sources.history import HistoryLayoutError
from offerlake.sources.zones import MissingDayError


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, storing the selected job's handler in ``job``."""
    parser = ArgumentParser("offerlake", description=__doc__)
    subparsers = parser.add_subparsers(
        title="jobs", dest="job_name", metavar="JOB", required=True
    )
    for module in (flow, analysis, streams):
        module.add_jobs(subparsers)
    return parser.parse_args(argv)


def _to_serializable(report: object) -> object:
    """Recursively convert a report's dataclasses to dicts and its mapping keys to strings."""
    if is_dataclass(report):
        return _to_serializable(asdict(report))
    if isinstance(report, Mapping):
        return {str(key): _to_serializable(value) for key, value in report.items()}
    return (
        [_to_serializable(entry) for entry in report]
        if isinstance(report, list)
        else report
    )


def run(spark: SparkSession, args: Namespace) -> str:
    """Run the selected job and return its report as JSON."""
    return json.dumps(
        _to_serializable(args.job(spark, args)), default=str, ensure_ascii=False
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI in its own Spark session. On an expected job error, print the message and exit with status 1."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerlake").setLevel(logging.INFO)
    with build_session(f"offerlake {args.job_name}") as spark:
        try:
            print(run(spark, args))
        except (HistoryLayoutError, MigrationError, MissingDayError) as error:
            raise SystemExit(f"offerlake {args.job_name}: {error}") from error

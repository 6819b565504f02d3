"""CLI jobs that read the history table: validation, reporting, model training and scoring."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from offerlake.cli import options
from offerlake.operators.curation import DEFAULT_VOCABULARY
from offerlake.plans import training
from offerlake.plans.dashboard import refresh_dashboard
from offerlake.plans.validate import validate_offers
from offerlake.queries import (
    extraction,
    intake,
    market,
    models,
    normalization,
    technologies,
    upkeep,
    warehouse,
)
from offerlake.queries.discovery import get_module_queries
from offerlake.sources.files import overwrite_table

REPORTS = get_module_queries(
    extraction, normalization, upkeep, intake, warehouse, market, technologies, models
)


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.table(options.history_table(spark, args).name)


def validate(spark: SparkSession, args: Namespace) -> dict:
    """Split the history table into valid and quarantined rows."""
    return {
        "failures": validate_offers(_read_history(spark, args), args.output).failures
    }


def dashboard(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the dashboard tables."""
    return {
        name: df.count()
        for name, df in refresh_dashboard(
            _read_history(spark, args), args.output
        ).items()
    }


def train(spark: SparkSession, args: Namespace) -> dict:
    """Train and evaluate the salary and job-type models, and save them to a new directory."""
    results = training.train_models(
        training.prepare_model_inputs(_read_history(spark, args)), args.models
    )
    return {name: result.scores for name, result in results.items()}


def score(spark: SparkSession, args: Namespace) -> dict:
    """Impute missing salaries and job types using the trained models."""
    offers = training.prepare_model_inputs(_read_history(spark, args))
    return {
        "n_offers": training.impute_missing_labels(
            offers, args.models, args.output
        ).count()
    }


def report(spark: SparkSession, args: Namespace) -> dict:
    """Compute a named report from a directory of tables and write it to <output>/<name>."""
    query = REPORTS[args.name]
    query_kwargs = (
        {} if args.wording is DEFAULT_VOCABULARY else {"wording": args.wording}
    )
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"offerlake report: {args.name} takes no --wording")
    return {
        args.name: overwrite_table(
            query(spark, args.data, **query_kwargs), args.output, args.name
        ).count()
    }


def add_jobs(subparsers) -> None:
    """Register this module's subcommands."""
    options.add_history(options.add_job(subparsers, "validate", validate, "output"))
    options.add_history(options.add_job(subparsers, "dashboard", dashboard, "output"))
    options.add_history(options.add_job(subparsers, "train", train, "models"))
    options.add_history(options.add_job(subparsers, "score", score, "models", "output"))
    parser = options.add_job(subparsers, "report", report, "data", "output")
    parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of %(choices)s"
    )
    options.add_wording(parser)

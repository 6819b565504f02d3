"""CLI jobs that run the daily pipeline, either stage by stage or end to end."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from offerlake import schemas
from offerlake.cli import options
from offerlake.operators.board import BASE_URL
from offerlake.plans import daily
from offerlake.plans.collect import collect_days
from offerlake.plans.curate import curate_days
from offerlake.plans.current_offers import upsert_current_offers
from offerlake.plans.enrich import EnrichReport, enrich_days
from offerlake.plans.load import LoadReport, load_days
from offerlake.plans.migrate import migrate_history
from offerlake.plans.quarantine import quarantine_pages
from offerlake.plans.repair import repair_history
from offerlake.sources import zones
from offerlake.sources.archive import PageArchive


def collect(spark: SparkSession, args: Namespace) -> dict:
    """Parse fetched listing pages into daily raw listings."""
    pages = zones.listing_page_zone(spark, args.listing_pages)
    raw = zones.raw_zone(spark, args.raw)
    page_report = (
        zones.page_status_zone(spark, args.page_report) if args.page_report else None
    )
    return {
        "listings": collect_days(
            pages,
            raw,
            options.get_selected_days(args, pages),
            page_report,
            args.base_url,
        )
    }


def enrich(spark: SparkSession, args: Namespace) -> dict[date, EnrichReport]:
    """Extract details for listed offers that are not yet in the history table."""
    raw = zones.raw_zone(spark, args.raw)
    enriched = zones.enriched_zone(spark, args.enriched)
    pages = PageArchive(
        spark, args.detail_pages, args.page_index or f"{args.enriched}/_page_index"
    )
    history = options.history_table(spark, args).read()
    return enrich_days(
        raw,
        history,
        pages,
        enriched,
        options.get_selected_days(args, raw),
        args.lookback,
        args.budget,
    )


def quarantine(spark: SparkSession, args: Namespace) -> dict:
    """Parse all fetched pages and quarantine those that failed, were truncated or yielded no data."""
    listing_pages = zones.listing_page_zone(spark, args.listing_pages).read()
    detail_pages = spark.read.schema(schemas.DETAIL_PAGES).parquet(args.detail_pages)
    quarantined = quarantine_pages(
        listing_pages, detail_pages, args.output, args.base_url
    )
    return {"problems": dict(quarantined.groupBy("problem").count().collect())}


def curate(spark: SparkSession, args: Namespace) -> dict:
    """Normalize the text of enriched offers into typed columns."""
    enriched = zones.enriched_zone(spark, args.enriched)
    curated = zones.curated_zone(spark, args.curated)
    return {
        "n_curated": curate_days(
            enriched, curated, options.get_selected_days(args, enriched), args.wording
        )
    }


def load(spark: SparkSession, args: Namespace) -> LoadReport:
    """Load or reload curated daily partitions into the history table, creating it if needed."""
    curated = zones.curated_zone(spark, args.curated)
    rejected = zones.curated_zone(spark, args.rejected)
    history = options.history_table(spark, args)
    return load_days(
        curated,
        history,
        rejected,
        options.get_selected_days(args, curated),
        args.allow_empty,
    )


def migrate(spark: SparkSession, args: Namespace) -> dict:
    """Migrate an unpartitioned history table to daily partitions, keeping its name."""
    history = options.history_table(spark, args)
    return {
        "migrated": migrate_history(history, args.new_location),
        "location": history.describe()["location"],
    }


def repair(spark: SparkSession, args: Namespace) -> dict:
    """Replace legacy placeholder values with nulls, rewriting only the affected daily partitions."""
    return {"repaired": repair_history(options.history_table(spark, args), args.output)}


def _build_lake(spark: SparkSession, args: Namespace) -> daily.DataLake:
    return daily.DataLake(spark, args.listing_pages, args.detail_pages, args.lake)


def _build_run_settings(args: Namespace) -> daily.RunSettings:
    return daily.RunSettings(
        args.base_url, args.lookback, args.budget, wording=args.wording
    )


def run_day(spark: SparkSession, args: Namespace) -> daily.RunReport:
    """Collect, enrich, curate and load one day of data."""
    return daily.run_day(
        _build_lake(spark, args),
        options.history_table(spark, args),
        args.run_date,
        _build_run_settings(args),
    )


def backfill(spark: SparkSession, args: Namespace) -> list[daily.RunReport]:
    """Run the daily pipeline for a date range, resuming where a previous attempt stopped."""
    lake = _build_lake(spark, args)
    history = options.history_table(spark, args)
    return daily.backfill(
        lake,
        history,
        args.first_day,
        args.last_day,
        _build_run_settings(args),
        resume=not args.redo,
    )


def upsert(spark: SparkSession, args: Namespace) -> dict:
    """Upsert curated daily partitions into the current offers table, which holds the latest row per offer."""
    curated = zones.curated_zone(spark, args.curated)
    history = options.history_table(spark, args).read()
    batches = curated.read(options.get_selected_days(args, curated))
    return {"version": upsert_current_offers(history, batches, args.output).version()}


def _add_base_url(parser: ArgumentParser) -> None:
    help_text = "what relative links are resolved against (default: %(default)s)"
    parser.add_argument("--base-url", default=BASE_URL, metavar="URL", help=help_text)


def _add_intake(parser: ArgumentParser) -> None:
    options.add_history(parser)
    options.add_lookback(parser)
    parser.add_argument(
        "--budget",
        type=options.positive,
        metavar="N",
        help="take in only a day's first N new offers",
    )


def add_jobs(subparsers) -> None:
    """Register this module's subcommands."""
    parser = options.add_job(
        subparsers, "run-day", run_day, "listing-pages", "detail-pages", "lake"
    )
    parser.add_argument("run_date", type=date.fromisoformat, metavar="YYYY-MM-DD")
    _add_base_url(parser)
    _add_intake(parser)
    options.add_wording(parser)

    parser = options.add_job(
        subparsers, "backfill", backfill, "listing-pages", "detail-pages", "lake"
    )
    parser.add_argument("first_day", type=date.fromisoformat, help="YYYY-MM-DD")
    parser.add_argument("last_day", type=date.fromisoformat, help="YYYY-MM-DD")
    parser.add_argument(
        "--redo",
        action="store_true",
        help="also run the days that were finished before",
    )
    _add_base_url(parser)
    _add_intake(parser)
    options.add_wording(parser)

    parser = options.add_job(subparsers, "collect", collect, "listing-pages", "raw")
    parser.add_argument(
        "--page-report",
        metavar="PATH",
        help="where to store the status and cards of each page",
    )
    _add_base_url(parser)
    options.add_days(parser)

    parser = options.add_job(
        subparsers, "enrich", enrich, "raw", "detail-pages", "enriched"
    )
    parser.add_argument(
        "--page-index",
        metavar="PATH",
        help="index of the pages (default: in the enriched folder)",
    )
    _add_intake(parser)
    options.add_days(parser)

    _add_base_url(
        options.add_job(
            subparsers,
            "quarantine",
            quarantine,
            "listing-pages",
            "detail-pages",
            "output",
        )
    )

    parser = options.add_job(subparsers, "curate", curate, "enriched", "curated")
    options.add_wording(parser)
    options.add_days(parser)

    parser = options.add_job(subparsers, "load", load, "curated", "rejected")
    parser.add_argument(
        "--allow-empty",
        action="store_true",
        help="let a day without rows empty its stored day",
    )
    options.add_history(parser)
    options.add_days(parser)

    parser = options.add_job(subparsers, "upsert", upsert, "curated", "output")
    options.add_history(parser)
    options.add_days(parser)

    parser = options.add_job(subparsers, "migrate", migrate)
    parser.add_argument(
        "--new-location", metavar="PATH", help="default: beside the old files"
    )
    options.add_history(parser)

    options.add_history(options.add_job(subparsers, "repair", repair, "output"))

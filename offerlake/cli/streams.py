"""Streaming jobs over file sources. Each job stores its checkpoint in its output directory."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from offerlake.cli import options
from offerlake.sources.history import TableStats
from offerlake.streaming import curation, dashboard, listings, pages
from offerlake.streaming.arrivals import Arrivals


def _build_stream_source(spark: SparkSession, args: Namespace, path: str) -> Arrivals:
    return Arrivals(spark, path, args.files_per_batch, args.poll_seconds)


def curate(spark: SparkSession, args: Namespace) -> TableStats:
    """Curate incoming enriched files and load the affected days into the history table."""
    history = options.history_table(spark, args)
    enriched_source = _build_stream_source(spark, args, args.enriched)
    curation.curate_stream(
        enriched_source, history, args.output, args.wording, args.follow_rewrites
    )
    return history.stats()


def queue(spark: SparkSession, args: Namespace) -> dict:
    """Queue listed offers that are new to the history table."""
    raw_source = _build_stream_source(spark, args, args.raw)
    history_df = options.history_table(spark, args).read()
    return {
        "n_queued": listings.queue_new_offers(
            raw_source, history_df, args.output, args.lookback
        ).count()
    }


def track(spark: SparkSession, args: Namespace) -> dict:
    """Track when each offer was first and last listed."""
    return {
        "n_offers": listings.track_listings(
            _build_stream_source(spark, args, args.raw), args.output
        ).count()
    }


def details(spark: SparkSession, args: Namespace) -> dict:
    """Upsert the fields of the latest detail page for each URL."""
    return {
        "n_urls": pages.upsert_latest_details(
            _build_stream_source(spark, args, args.detail_pages), args.output
        ).count()
    }


def pairs(spark: SparkSession, args: Namespace) -> dict:
    """Join detail pages to the listings from their fetch date."""
    raw_source, page_source = (
        _build_stream_source(spark, args, path)
        for path in (args.raw, args.detail_pages)
    )
    return {
        "n_pairs": pages.join_pages_to_listings(
            raw_source, page_source, args.output
        ).count()
    }


def health(spark: SparkSession, args: Namespace) -> dict:
    """Flag hourly windows with too many fetch failures."""
    windows_df = pages.monitor_fetch_health(
        _build_stream_source(spark, args, args.detail_pages), args.output
    )
    return {"n_alerts": windows_df.where("is_alert").count()}


def counts(spark: SparkSession, args: Namespace) -> dict:
    """Maintain offer counts and average salary by region and work mode."""
    return {
        "n_groups": dashboard.update_dashboard_counts(
            _build_stream_source(spark, args, args.curated), args.output
        ).count()
    }


def scores(spark: SparkSession, args: Namespace) -> dict:
    """Score incoming enriched offers with the salary model."""
    enriched_source = _build_stream_source(spark, args, args.enriched)
    scored_df = curation.score_stream(
        enriched_source, f"{args.models}/salary", args.output, args.wording
    )
    return {"n_scored": scored_df.count()}


def _add_stream(subparsers, job: options.Job, *path_options: str) -> ArgumentParser:
    parser = options.add_job(
        subparsers, f"stream-{job.__name__}", job, *path_options, "output"
    )
    int_kwargs = {"type": options.positive, "metavar": "N"}
    parser.add_argument(
        "--files-per-batch", help="default: all that are waiting", **int_kwargs
    )
    parser.add_argument(
        "--poll-seconds", help="keep running (default: catch up and stop)", **int_kwargs
    )
    return parser


def add_jobs(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = _add_stream(subparsers, curate, "enriched")
    parser.add_argument(
        "--follow-rewrites",
        action="store_true",
        help="drop a touched day's rows from deleted files",
    )
    options.add_history(parser)
    options.add_wording(parser)

    parser = _add_stream(subparsers, queue, "raw")
    options.add_history(parser)
    options.add_lookback(parser)

    options.add_wording(_add_stream(subparsers, scores, "enriched", "models"))
    _add_stream(subparsers, track, "raw")
    _add_stream(subparsers, details, "detail-pages")
    _add_stream(subparsers, pairs, "raw", "detail-pages")
    _add_stream(subparsers, health, "detail-pages")
    _add_stream(subparsers, counts, "curated")

"""Daily pipeline from fetched pages to the history table, run for a single date or as a backfill."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import batched, dropwhile

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from offerlake import schemas
from offerlake.analytics.funnel import listed_daily
from offerlake.functions.measures import total
from offerlake.operators.board import BASE_URL, CARD_LAYOUT, DETAIL_FIELDS, CardLayout
from offerlake.operators.curation import DEFAULT_VOCABULARY, CurationVocabulary
from offerlake.operators.extraction import Field
from offerlake.operators.intake import LOOKBACK_DAYS
from offerlake.plans.collect import collect_days
from offerlake.plans.curate import curate_days
from offerlake.plans.enrich import EnrichReport, enrich_days
from offerlake.plans.load import LoadReport, load_days
from offerlake.sources import zones
from offerlake.sources.archive import PageArchive
from offerlake.sources.history import HistoryTable
from offerlake.sources.tables import create_small_df
from offerlake.sources.zones import MissingDayError

log = logging.getLogger(__name__)


class DataLake:
    """The pipeline's storage locations: the fetched input pages and the output zones under ``root``."""

    def __init__(
        self, spark: SparkSession, listing_pages: str, detail_pages: str, root: str
    ) -> None:
        self.spark = spark
        self.listing_pages = zones.listing_page_zone(spark, listing_pages)
        self.detail_pages_path = detail_pages
        self.page_index_path = f"{root}/page_index"
        self.page_status = zones.page_status_zone(spark, f"{root}/page_status")
        self.raw = zones.raw_zone(spark, f"{root}/raw")
        self.enriched = zones.enriched_zone(spark, f"{root}/enriched")
        self.curated = zones.curated_zone(spark, f"{root}/curated")
        self.rejected = zones.curated_zone(spark, f"{root}/rejected")
        self.run_log = zones.Zone(spark, f"{root}/run_log", schemas.RUN_LOG)


@dataclass(frozen=True)
class RunSettings:
    """Run configuration: the job board's URL, layout and vocabulary, the lookback window and the enrichment budget."""

    base_url: str = BASE_URL
    lookback: int = LOOKBACK_DAYS
    budget: int | None = None
    layout: CardLayout = CARD_LAYOUT
    fields: Mapping[str, Field] = field(default_factory=lambda: DETAIL_FIELDS)
    wording: CurationVocabulary = DEFAULT_VOCABULARY


DEFAULT_RUN_SETTINGS = RunSettings()


@dataclass(frozen=True)
class RunReport:
    """Row counts for the four pipeline stages."""

    listings: dict[date, int]
    enriched: dict[date, EnrichReport]
    n_curated: int
    loaded: LoadReport


def _write_run_log(
    lake: DataLake, history: HistoryTable, enriched: Mapping[date, EnrichReport]
) -> None:
    """Overwrite the run log row of each processed day with that day's counts, from pages to loaded rows."""
    row_counts = {
        day: stats.n_rows for day, stats in history.day_stats().items() if day
    }
    intake_rows = (
        (
            day,
            report.n_known,
            report.n_new,
            report.n_enriched,
            sum(n for load_day, n in row_counts.items() if load_day <= day),
        )
        for day, report in enriched.items()
    )
    intake_schema = schemas.select_fields(
        schemas.RUN_LOG, "scrap_date", "n_known", "n_new", "n_enriched", "total_rows"
    )
    is_kept = col("status") == "kept"
    page_counts_df = lake.page_status.read(enriched).select(
        "scrap_date",
        is_kept.cast("long").alias("n_pages"),
        (col("status") == "failed").cast("long").alias("n_failed_pages"),
        when(is_kept, col("n_cards")).alias("n_cards"),
    )
    counts_df = create_small_df(lake.spark, intake_rows, intake_schema).unionByName(
        page_counts_df, allowMissingColumns=True
    )
    counts_df = counts_df.unionByName(
        listed_daily(lake.raw.read(enriched)), allowMissingColumns=True
    )
    lake.run_log.write(
        counts_df.groupBy("scrap_date").agg(*map(total, schemas.RUN_LOG.names[1:])),
        is_clustered=True,
    )


def _run_pipeline(
    lake: DataLake, history: HistoryTable, days: Sequence[date], settings: RunSettings
) -> RunReport:
    history.prepare()
    listing_counts = collect_days(
        lake.listing_pages,
        lake.raw,
        days,
        lake.page_status,
        settings.base_url,
        settings.layout,
    )
    enrich_reports = enrich_days(
        lake.raw,
        history.read(),
        PageArchive(lake.spark, lake.detail_pages_path, lake.page_index_path),
        lake.enriched,
        days,
        lookback=settings.lookback,
        budget=settings.budget,
        in_sequence=True,
        fields=settings.fields,
    )
    n_curated = curate_days(lake.enriched, lake.curated, days, settings.wording)
    load_report = load_days(
        lake.curated, history, lake.rejected, days, allow_empty=True
    )
    _write_run_log(lake, history, enrich_reports)
    return RunReport(listing_counts, enrich_reports, n_curated, load_report)


def run_day(
    lake: DataLake,
    history: HistoryTable,
    run_date: date,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> RunReport:
    """Collect, enrich, curate and load one day, and record its counts in the run log.

    The run is idempotent: each stage reads the previous stage's output and overwrites only that day's
    partition, and an upstream error aborts the run before the load.
    """
    if lake.listing_pages.read([run_date]).isEmpty():
        raise MissingDayError(
            f"There are no result pages of {run_date}, so its history is left as it is"
        )
    return _run_pipeline(lake, history, [run_date], settings)


def backfill(
    lake: DataLake,
    history: HistoryTable,
    first_day: date = date.min,
    last_day: date = date.max,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    days_per_step: int = 31,
    resume: bool = True,
) -> list[RunReport]:
    """Backfill each date in the range that has pages, producing the same history as sequential ``run_day`` calls.

    Days are processed in batches of ``days_per_step``, and the number of Spark jobs per batch does not grow
    with its size. If a budget is set, days are processed one at a time. Completed days are recorded in the
    run log, and ``resume`` starts from the first day missing from it.
    """
    completed_days = set(lake.run_log.folder_days()) if resume else set()
    days_in_range = (
        day for day in lake.listing_pages.days() if first_day <= day <= last_day
    )
    pending_days = dropwhile(completed_days.__contains__, days_in_range)
    reports = []
    for days in batched(pending_days, days_per_step if settings.budget is None else 1):
        reports.append(_run_pipeline(lake, history, days, settings))
        log.info("Backfilled %s to %s", days[0], days[-1])
    return reports

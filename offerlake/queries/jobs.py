"""Run the daily pipeline's batch jobs against a scratch lake or warehouse and read back the results."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, count_distinct, lit

from offerlake import schemas
from offerlake.plans import current_offers, daily, migrate, quarantine, repair
from offerlake.plans.collect import collect_days
from offerlake.plans.curate import curate_days
from offerlake.plans.enrich import enrich_days
from offerlake.plans.load import load_days
from offerlake.queries.inputs import (
    open_page_archive,
    create_scratch_history,
    copy_history_to_scratch,
)
from offerlake.queries.normalization import NORMALIZED_SQL
from offerlake.sources import zones
from offerlake.sources.days import is_in_days
from offerlake.sources.files import qualify_path
from offerlake.sources.history import HistoryLayoutError
from offerlake.sources.scratch import scratch_folder
from offerlake.sources.tables import create_empty_df, read_table, table_path

log = logging.getLogger(__name__)


def _get_batches_zone(spark: SparkSession, data_dir: str) -> zones.Zone:
    return zones.curated_zone(spark, table_path(data_dir, "curated_batches"))


def _create_rejected_zone(spark: SparkSession) -> zones.Zone:
    return zones.curated_zone(spark, scratch_folder(spark, "rejected"))


def _create_lake(spark: SparkSession, data_dir: str) -> daily.DataLake:
    listing_pages_path, detail_pages_path = (
        table_path(data_dir, name) for name in ("listing_pages", "detail_pages")
    )
    return daily.DataLake(
        spark, listing_pages_path, detail_pages_path, scratch_folder(spark, "lake")
    )


def collect_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job for every crawl date and return the stored raw listings."""
    pages = zones.listing_page_zone(spark, table_path(data_dir, "listing_pages"))
    raw = zones.raw_zone(spark, scratch_folder(spark, "raw"))
    collect_days(
        pages,
        raw,
        page_report=zones.page_status_zone(spark, scratch_folder(spark, "page_status")),
    )
    return raw.read()


def enrich_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job on every raw listings partition and return the stored enriched offers."""
    history = read_table(spark, data_dir, "offer_history")
    archive = open_page_archive(spark, data_dir)
    enriched = zones.enriched_zone(spark, scratch_folder(spark, "enriched"))
    enrich_days(
        zones.raw_zone(spark, table_path(data_dir, "raw_listings")),
        history,
        archive,
        enriched,
    )
    return enriched.read()


CURATED_OFFERS_SQL = f"SELECT * EXCLUDE (raw) FROM {NORMALIZED_SQL}"


def curate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curation job on every enriched partition and return the stored curated offers."""
    curated = zones.curated_zone(spark, scratch_folder(spark, "curated"))
    curate_days(
        zones.enriched_zone(spark, table_path(data_dir, "enriched_offers")), curated
    )
    return curated.read().drop("batch_date")


CREATED_HISTORY_SQL = f"""
SELECT {", ".join(schemas.CURATED.names)}
FROM (SELECT *, NULL::VARCHAR[] AS requirements_optional FROM curated_batches) WHERE scrap_date = batch_date
"""


def create_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest batch into an empty warehouse, then the remaining batches, and return the new table."""
    batches = _get_batches_zone(spark, data_dir)
    history = create_scratch_history(spark)
    rejected = _create_rejected_zone(spark)
    days = batches.days()
    load_days(batches, history, rejected, days[:1])
    load_days(batches, history, rejected, days[1:])
    return history.read()


LOADED_HISTORY_SQL = f"""
WITH accepted AS ({CREATED_HISTORY_SQL})
SELECT * FROM offer_history WHERE scrap_date NOT IN (SELECT scrap_date FROM accepted)
UNION ALL SELECT * FROM accepted
"""


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch into the existing history and return the table."""
    history = copy_history_to_scratch(spark, data_dir)
    load_days(_get_batches_zone(spark, data_dir), history, _create_rejected_zone(spark))
    return history.read()


MIGRATED_HISTORY_SQL = f"""
WITH accepted AS ({CREATED_HISTORY_SQL} AND batch_date = (SELECT max(batch_date) FROM curated_batches))
SELECT scrap_date, count(*) AS n_rows, count(DISTINCT offer_id) AS n_offers,
    sum(coalesce(len(technologies_required), 0))::BIGINT AS n_tags, sum(salary_equiv_monthly) AS salary_sum
FROM (
    SELECT * FROM offer_history WHERE scrap_date NOT IN (SELECT scrap_date FROM accepted)
    UNION ALL SELECT * FROM accepted
) GROUP BY ALL
"""


def migrate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate an unpartitioned history table, load the latest batch and return daily totals."""
    batches = _get_batches_zone(spark, data_dir)
    history = create_scratch_history(spark)
    rejected = _create_rejected_zone(spark)
    history.create_namespace()
    # The migration only reads the legacy table's files, so the table can point directly at the input.
    legacy_path = qualify_path(spark, table_path(data_dir, "offer_history"))
    spark.catalog.createTable(history.name, legacy_path, "parquet", schemas.CURATED)
    days_to_load = batches.days()[-1:]
    try:
        load_days(batches, history, rejected, days_to_load)
    except HistoryLayoutError as error:
        log.info("%s", error)
        migrate.migrate_history(history, history.location)
        load_days(batches, history, rejected, days_to_load)
    grouped_by_day = history.read().groupBy("scrap_date")
    return grouped_by_day.agg(
        count("*").alias("n_rows"),
        count_distinct("offer_id").alias("n_offers"),
        F.sum(coalesce(array_size("technologies_required"), lit(0))).alias("n_tags"),
        F.sum("salary_equiv_monthly").alias("salary_sum"),
    )


REPAIRED_HISTORY_SQL = """
SELECT * REPLACE (
    nullif(offer_id, '') AS offer_id,
    nullif(location_city, '') AS location_city,
    nullif(location_region, '') AS location_region,
    if(valid_until = make_date(year(scrap_date), 1, 1) AND (month(scrap_date) > 1 OR valid_until < date_added),
        NULL, valid_until) AS valid_until
) FROM offer_history
"""


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings and placeholder expiry dates from older loads with nulls, and return the table."""
    history = copy_history_to_scratch(spark, data_dir)
    repair.repair_history(history, scratch_folder(spark, "repair"))
    return history.read()


def run_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline for the earliest crawl date and return that history partition."""
    lake = _create_lake(spark, data_dir)
    history = copy_history_to_scratch(spark, data_dir)
    run_dates = lake.listing_pages.days()[:1]
    for run_date in run_dates:
        daily.run_day(lake, history, run_date)
    return history.read().where(is_in_days("scrap_date", run_dates))


def backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all crawl dates in chronological order and return those history partitions."""
    lake = _create_lake(spark, data_dir)
    history = copy_history_to_scratch(spark, data_dir)
    days = [day for step in daily.backfill(lake, history) for day in step.listings]
    return history.read().where(is_in_days("scrap_date", days))


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all crawl dates and return the run log, with daily counts from pages through to loaded rows."""
    lake = _create_lake(spark, data_dir)
    history = copy_history_to_scratch(spark, data_dir)
    return (
        lake.run_log.read()
        if daily.backfill(lake, history)
        else create_empty_df(spark, schemas.RUN_LOG)
    )


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all fetched pages and return the failed, truncated or empty ones with their quarantine reason."""
    listing_pages, detail_pages = (
        read_table(spark, data_dir, name) for name in ("listing_pages", "detail_pages")
    )
    return quarantine.quarantine_pages(
        listing_pages, detail_pages, scratch_folder(spark, "extracted")
    )


UPSERTED_OFFERS_SQL = f"""
SELECT * EXCLUDE (is_merged) FROM (
    SELECT *, false AS is_merged FROM offer_history UNION ALL SELECT *, true FROM ({CREATED_HISTORY_SQL})
) WHERE offer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY scrap_date DESC, is_merged DESC, url) = 1
"""


def upsert_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each offer's latest row to a table, upsert the pending batches into it and return the result."""
    history, batches = (
        read_table(spark, data_dir, name)
        for name in ("offer_history", "curated_batches")
    )
    return current_offers.upsert_current_offers(
        history, batches, scratch_folder(spark, "current")
    ).read()

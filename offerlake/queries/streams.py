"""Streaming queries that replay stored tables in micro-batches and return the output once all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerlake import schemas
from offerlake.plans.training import prepare_model_inputs, train_salary_model
from offerlake.queries.inputs import (
    CARDS_SQL,
    CURRENT_OFFERS_SQL,
    create_scratch_history,
)
from offerlake.queries.intake import NEW_OFFERS_SQL
from offerlake.sources.scratch import scratch_folder
from offerlake.sources.tables import TABLE_SCHEMAS, read_table, table_path
from offerlake.streaming import curation, dashboard, listings, pages
from offerlake.streaming.arrivals import Arrivals, replay_table


def _replay_table(
    spark: SparkSession, data_dir: str, name: str, columns: StructType | None = None
) -> Arrivals:
    return replay_table(
        spark, table_path(data_dir, name), columns or TABLE_SCHEMAS[name]
    )


def curate_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and load enriched files as they arrive, and return the resulting history table."""
    enriched_source = _replay_table(spark, data_dir, "enriched_offers")
    history = create_scratch_history(spark)
    curation.curate_stream(enriched_source, history, scratch_folder(spark, "curation"))
    return history.read()


STREAM_NEW_OFFERS_SQL = f"""
SELECT offer_id, scrap_date, url, date_added_raw FROM ({NEW_OFFERS_SQL})
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY scrap_date) = 1
"""


def stream_new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated queue of offers to enrich, excluding those in the recent history."""
    listings_source = _replay_table(spark, data_dir, "raw_listings", schemas.RAW_LINKS)
    return listings.queue_new_offers(
        listings_source,
        read_table(spark, data_dir, "offer_history"),
        scratch_folder(spark, "queue"),
    )


STREAM_LISTING_TRACKER_SQL = f"""
SELECT offer_id, min(scrap_date) OVER w AS first_seen, scrap_date AS last_seen,
    count(DISTINCT scrap_date) OVER w AS n_days, title_raw, company_raw, url
FROM {CARDS_SQL} WINDOW w AS (PARTITION BY offer_id)
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY scrap_date DESC, search_id, page_no, card_pos) = 1
"""


def stream_listing_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each offer's first and last seen dates, number of days seen and latest listing fields."""
    return listings.track_listings(
        _replay_table(spark, data_dir, "raw_listings"), scratch_folder(spark, "tracker")
    )


def stream_extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from incoming detail pages and upsert the latest record for each URL."""
    return pages.upsert_latest_details(
        _replay_table(spark, data_dir, "detail_pages"), scratch_folder(spark, "details")
    )


def stream_attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the detail page and listing streams, matching each page to listings from its fetch date."""
    listings_source = _replay_table(spark, data_dir, "raw_listings", schemas.RAW_LINKS)
    return pages.join_pages_to_listings(
        listings_source,
        _replay_table(spark, data_dir, "detail_pages"),
        scratch_folder(spark, "pairs"),
    )


STREAM_FETCH_HEALTH_SQL = """
SELECT window_start, count(*) AS n_fetches, count(*) - count(html) AS n_failed, n_failed * 10 > n_fetches AS is_alert
FROM (
    SELECT html, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM detail_pages
) GROUP BY window_start
"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches and failures in sliding one-hour windows, flagging failure rates above 10%."""
    return pages.monitor_fetch_health(
        _replay_table(spark, data_dir, "detail_pages"), scratch_folder(spark, "health")
    )


STREAM_DASHBOARD_COUNTS_SQL = f"""
SELECT nullif(location_region, '') AS location_region, work_mode, count(*) AS n_offers,
    count(salary_equiv_monthly) AS n_salaries, avg(salary_equiv_monthly) AS avg_salary
FROM {CURRENT_OFFERS_SQL} GROUP BY 1, 2
"""


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update offer counts and mean salary by region and work mode as curated rows arrive."""
    curated_source = _replay_table(
        spark, data_dir, "offer_history", dashboard.DASHBOARD_INPUT_SCHEMA
    )
    return dashboard.update_dashboard_counts(
        curated_source, scratch_folder(spark, "counts")
    )


def stream_salary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a salary model on the offer history, then curate and score the stream of enriched offers."""
    output_dir = scratch_folder(spark, "scores")
    train_salary_model(
        prepare_model_inputs(read_table(spark, data_dir, "offer_history")),
        f"{output_dir}/model",
    )
    return curation.score_stream(
        _replay_table(spark, data_dir, "enriched_offers"),
        f"{output_dir}/model",
        output_dir,
    )

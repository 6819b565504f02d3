"""Streaming jobs over fetched offer pages."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnull,
    to_date,
    when,
    window,
)
from pyspark.sql.types import StructType

from offerlake import schemas
from offerlake.operators.board import DETAIL_FIELDS
from offerlake.operators.details import extract_details, store_and_track_failures
from offerlake.operators.extraction import Field
from offerlake.operators.intake import CRAWL_ORDER
from offerlake.operators.ranking import first_per_key
from offerlake.operators.skew import fits_broadcast, lookup_join
from offerlake.sources.journal import Journal
from offerlake.sources.keyed import KeyedTable
from offerlake.sources.zones import Zone
from offerlake.streaming.arrivals import Arrivals

log = logging.getLogger(__name__)

# There are only 96 windows per day regardless of fetch volume, so their state needs few partitions.
_WINDOW_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_FETCH_SCHEMA = schemas.schema(
    fetch_id=schemas.LONG, url=schemas.STRING, scrap_date=schemas.DATE
)
_TITLES_SCHEMA = schemas.schema(_FETCH_SCHEMA, job_title=schemas.STRING)
_PAIRS_SCHEMA = schemas.schema(
    _FETCH_SCHEMA, date_added_raw=schemas.STRING, job_title=schemas.STRING
)
_DETAILS_SCHEMA = StructType(
    [_FETCH_SCHEMA["url"], _FETCH_SCHEMA["fetch_id"], *schemas.DETAILS]
)
_HEALTH_SCHEMA = schemas.schema(
    window_start=schemas.TIMESTAMP_NTZ,
    n_fetches=schemas.LONG,
    n_failed=schemas.LONG,
    is_alert=schemas.BOOLEAN,
)


def details_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table that ``upsert_latest_details`` maintains under ``output_path``."""
    return KeyedTable(
        spark, f"{output_path}/details", _DETAILS_SCHEMA, ["url"], [desc("fetch_id")]
    )


def upsert_latest_details(
    page_source: Arrivals, output_path: str, fields: Mapping[str, Field] = DETAIL_FIELDS
) -> DataFrame:
    """Upsert the fields extracted from the latest page for each URL, and return the stored details.

    Failed fetches go to ``<output_path>/failed``, and pages with extraction errors to ``<output_path>/unreadable``.
    """
    table = details_table(page_source.spark, output_path)

    def upsert(details_df: DataFrame) -> None:
        table.merge(first_per_key(details_df, table.keys, table.order))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, errors_df = store_and_track_failures(
            extract_details(batch_df, fields, with_failures=True), upsert
        )
        if errors_df is not None:
            errors_df.drop(*fields).write.parquet(
                f"{output_path}/unreadable/batch={batch_id}", "overwrite"
            )
        batch_df.where("html IS NULL").drop("html").write.parquet(
            f"{output_path}/failed/batch={batch_id}", "overwrite"
        )

    page_source.for_each_batch(
        page_source.stream(schemas.DETAIL_PAGES),
        process_batch,
        f"{output_path}/progress",
    )
    return table.read()


def _join_titles_to_cards(titles_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    join_keys = ["url", "scrap_date"]
    # Most listing cards have no fetched page, so prune them with a semi join before the shuffle: on URL and date
    # if those keys are small enough to broadcast, otherwise on date alone.
    fetched_keys_df = titles_df.select(
        join_keys if fits_broadcast(titles_df) else ["scrap_date"]
    ).distinct()
    candidates_df = cards_df.join(
        broadcast(fetched_keys_df), fetched_keys_df.columns, "left_semi"
    )
    return lookup_join(
        titles_df,
        first_per_key(candidates_df, join_keys, CRAWL_ORDER),
        join_keys,
        ["fetch_id"],
        how="inner",
    )


def join_pages_to_listings(
    raw_source: Arrivals, page_source: Arrivals, output_path: str
) -> DataFrame:
    """Join each page to the first listing card for its URL on the fetch date, and return the joined rows.

    A stream-stream join would emit every combination of card and fetch for a URL, and could not retract a
    match when an earlier card arrives late. Instead, both sides are written to journals, and each micro-batch
    recomputes the join for the affected dates into ``<output_path>/pairs``.
    """
    listings_df = raw_source.stream(schemas.RAW_LINKS)
    fetches_df = page_source.stream(schemas.DETAIL_PAGES).withColumn(
        "scrap_date", to_date("fetched_at")
    )
    cards_journal = Journal(raw_source.spark, f"{output_path}/cards", schemas.RAW_LINKS)
    titles_journal = Journal(raw_source.spark, f"{output_path}/titles", _TITLES_SCHEMA)
    pairs_zone = Zone(raw_source.spark, f"{output_path}/pairs", _PAIRS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = extract_details(
            batch_df,
            {"job_title": DETAIL_FIELDS["job_title"]},
            ["fetch_id", "url", "scrap_date"],
        )
        affected_dates = titles_journal.file(parsed_df, batch_id) | cards_journal.file(
            batch_df.where("fetch_id IS NULL"), batch_id
        )
        pairs_zone.write(
            _join_titles_to_cards(
                titles_journal.read(affected_dates), cards_journal.read(affected_dates)
            )
        )

    raw_source.for_each_batch(
        listings_df.unionByName(fetches_df, allowMissingColumns=True),
        process_batch,
        f"{output_path}/progress",
    )
    return pairs_zone.read()


def health_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table that ``monitor_fetch_health`` maintains under ``output_path``."""
    return KeyedTable(spark, f"{output_path}/windows", _HEALTH_SCHEMA, ["window_start"])


def monitor_fetch_health(
    page_source: Arrivals, output_path: str, alert_threshold_percent: int = 10
) -> DataFrame:
    """Update and return fetch and failure counts over one-hour windows that slide every 15 minutes.

    Log a warning if any window updated by a micro-batch has a failure rate above ``alert_threshold_percent``.
    """
    window_counts_df = (
        page_source.stream(schemas.DETAIL_PAGES)
        .groupBy(
            window("fetched_at", "1 hour", "15 minutes")["start"].alias("window_start")
        )
        .agg(count("*").alias("n_fetches"), count_if(isnull("html")).alias("n_failed"))
        .withColumn(
            "is_alert",
            col("n_failed") * 100 > col("n_fetches") * alert_threshold_percent,
        )
    )
    table = health_table(page_source.spark, output_path)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        observation = Observation()
        latest_alert = F.max(
            when(col("is_alert"), col("window_start").cast("string"))
        ).alias("start")
        table.merge(batch_df.observe(observation, latest_alert))
        if window_start := observation.get["start"]:
            log.warning(
                "Over %d%% of fetches failed, most recently in the hour from %s",
                alert_threshold_percent,
                window_start,
            )

    page_source.for_each_batch(
        window_counts_df, process_batch, f"{output_path}/progress", _WINDOW_STATE_CONF
    )
    return table.read()

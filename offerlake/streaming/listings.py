"""Streaming jobs over raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct, unix_date

from offerlake import schemas
from offerlake.operators.intake import (
    CRAWL_ORDER,
    LOOKBACK_DAYS,
    extract_keyed_listings,
    find_new_offers,
    filter_recent_history,
)
from offerlake.operators.ranking import first_per_key
from offerlake.sources.keyed import KeyedTable
from offerlake.streaming.arrivals import LARGE_STATE_CONF, Arrivals

_QUEUE_SCHEMA = schemas.schema(schemas.RAW_LINKS, offer_id=schemas.STRING)
_TRACKER_SCHEMA = schemas.schema(
    offer_id=schemas.STRING,
    first_seen=schemas.DATE,
    last_seen=schemas.DATE,
    n_days=schemas.LONG,
    title_raw=schemas.STRING,
    company_raw=schemas.STRING,
    url=schemas.STRING,
)


def queue_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table that ``queue_new_offers`` maintains under ``output_path``."""
    return KeyedTable(
        spark,
        f"{output_path}/queue",
        _QUEUE_SCHEMA,
        ["offer_id"],
        ["scrap_date", *CRAWL_ORDER],
    )


def queue_new_offers(
    raw_source: Arrivals,
    history_df: DataFrame,
    output_path: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert each offer's earliest listing that has no match in recent history into the queue, and return the queue."""
    queue = queue_table(raw_source.spark, output_path)

    def enqueue_batch(batch_df: DataFrame, _: int) -> None:
        min_date, max_date = batch_df.agg(
            F.min("scrap_date"), F.max("scrap_date")
        ).first()
        if min_date is not None:
            new_offers_df = find_new_offers(
                batch_df,
                filter_recent_history(history_df, min_date, max_date, lookback_days),
                lookback_days,
            )
            queue.merge(first_per_key(new_offers_df, queue.keys, queue.order))

    raw_source.for_each_batch(
        raw_source.stream(schemas.RAW_LINKS), enqueue_batch, f"{output_path}/progress"
    )
    return queue.read().select("offer_id", "scrap_date", "url", "date_added_raw")


def tracker_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table that ``track_listings`` maintains under ``output_path``."""
    return KeyedTable(spark, f"{output_path}/offers", _TRACKER_SCHEMA, ["offer_id"])


def track_listings(raw_source: Arrivals, output_path: str) -> DataFrame:
    """Update and return each offer's first and last seen dates, distinct day count and latest listing.

    The state per offer is one listing and a set of dates. Listings are partially aggregated before the shuffle,
    and each micro-batch upserts only the offers it contains.
    """
    sortable_listing = struct(
        -unix_date("scrap_date"), *CRAWL_ORDER, "title_raw", "company_raw", "url"
    )
    offers_df = (
        extract_keyed_listings(raw_source.stream(schemas.RAW))
        .groupBy("offer_id")
        .agg(
            collect_set("scrap_date").alias("days"),
            F.min(sortable_listing).alias("card"),
        )
        .selectExpr(
            "offer_id",
            "array_min(days) AS first_seen",
            "array_max(days) AS last_seen",
            "bigint(size(days)) AS n_days",
            "card.title_raw",
            "card.company_raw",
            "card.url",
        )
    )
    table = tracker_table(raw_source.spark, output_path)
    raw_source.for_each_batch(
        offers_df,
        lambda batch_df, _: table.merge(batch_df),
        f"{output_path}/progress",
        LARGE_STATE_CONF,
    )
    return table.read()

"""Identify new offers in the listings and join them to their detail pages.

Both sides of every shuffle join are first deduplicated to one row per key and day, so offers pinned to
every page and heavily duplicated rows do not cause skew.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    datediff,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    try_element_at,
    when,
)

from offerlake.functions.vocabulary import OFFER_ID_PATTERN
from offerlake.operators.board import DETAIL_FIELDS
from offerlake.operators.details import (
    filter_pages_by_fetch_id,
    extract_details,
    prefilter_fetches,
    get_latest_fetches,
)
from offerlake.operators.extraction import Field
from offerlake.operators.ranking import first_per_key, top_n_per_key
from offerlake.operators.skew import broadcast_if_small, fits_broadcast
from offerlake.sources.scratch import materialize

LOOKBACK_DAYS = 45
DAILY_BUDGET = 20_000
CRAWL_ORDER = ("search_id", "page_no", "card_pos")
CANDIDATE_COLUMNS = ("scrap_date", "offer_id", "url", "date_added_raw", *CRAWL_ORDER)


def extract_keyed_listings(listings: DataFrame) -> DataFrame:
    """Extract ``offer_id`` from each listing's URL, dropping adverts that have no ID."""
    # explode() evaluates the regex once per row; a filter on the ID would be pushed down and evaluate it again.
    first_match = F.slice(regexp_extract_all("url", lit(OFFER_ID_PATTERN)), 1, 1)
    return listings.withColumn("offer_id", explode(first_match))


def dedup_by_offer(cards: DataFrame) -> DataFrame:
    """Deduplicate cards by offer and day across all URLs and searches, keeping the first in crawl order."""
    return first_per_key(cards, ["offer_id", "scrap_date"], CRAWL_ORDER).select(
        *CANDIDATE_COLUMNS
    )


def dedup_by_offer_with_counts(cards: DataFrame) -> DataFrame:
    """Deduplicate like ``dedup_by_offer``, adding the distinct card and URL counts for each row.

    Duplicates per card, cards per URL and URLs per offer can all be skewed, so each is aggregated separately.
    """
    per_url = (
        cards.select(*CANDIDATE_COLUMNS)
        .distinct()
        .groupBy("offer_id", "scrap_date", "url")
        .agg(
            count("*").alias("n_cards"),
            F.min(struct(*CRAWL_ORDER, "date_added_raw")).alias("card"),
        )
    )
    per_offer = per_url.groupBy("offer_id", "scrap_date").agg(
        F.min(struct("card", "url")).alias("first"),
        F.sum("n_cards").alias("n_cards"),
        count("*").alias("n_urls"),
    )
    return per_offer.select("*", "first.url", "first.card.*").select(
        *CANDIDATE_COLUMNS, "n_cards", "n_urls"
    )


def filter_recent_history(
    history: DataFrame,
    start_date: date,
    end_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Prune history partitions to the lookback windows of the runs from ``start_date`` to ``end_date``.

    Each window excludes its run date, so a rerun does not treat its own output as already known.
    """
    window_start = start_date - timedelta(lookback_days)
    window_end = (end_date or start_date) - timedelta(1)
    return history.where(col("scrap_date").between(window_start, window_end))


def get_lookback_history(
    listings: DataFrame, history: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Apply ``filter_recent_history`` for the date range covered by ``listings``."""
    start_date, end_date = listings.agg(
        F.min("scrap_date"), F.max("scrap_date")
    ).first()
    return (
        filter_recent_history(history, start_date, end_date, lookback_days)
        if start_date
        else history.where("false")
    )


def get_known_offer_ids(history: DataFrame) -> DataFrame:
    """Return the distinct non-null offer IDs in a full or filtered history."""
    return history.select("offer_id").dropna().distinct()


def get_offer_loads(history: DataFrame) -> DataFrame:
    """Return the distinct ``(offer_id, scrap_date)`` pairs that record when each offer was loaded."""
    return (
        history.select("offer_id", "scrap_date")
        .where("offer_id IS NOT NULL")
        .distinct()
    )


def drop_known_offers(
    cards: DataFrame, loads: DataFrame, lookback_days: int
) -> DataFrame:
    """Drop cards whose offer appears in ``loads`` (from ``get_offer_loads``) in the preceding ``lookback_days``."""
    is_same_offer = col("offer_id") == col("loaded_id")
    is_recent = datediff("scrap_date", "loaded_on").between(1, lookback_days)
    return cards.join(
        loads.toDF("loaded_id", "loaded_on"), is_same_offer & is_recent, "left_anti"
    )


def find_new_offers(
    listings: DataFrame, history: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each day's listed offers that were not loaded into the history in the preceding ``lookback_days``.

    Most cards belong to known offers. If the history fits in a broadcast, they are dropped before the shuffle.
    Otherwise, the cards are deduplicated first to avoid hot keys in the sort-merge join.
    """
    cards = extract_keyed_listings(listings)
    loads = history.select("offer_id", "scrap_date")
    if fits_broadcast(loads):
        return dedup_by_offer(
            drop_known_offers(cards, broadcast(get_offer_loads(loads)), lookback_days)
        )
    return drop_known_offers(
        dedup_by_offer(cards), get_offer_loads(loads).hint("merge"), lookback_days
    )


def cap_offers(offers: DataFrame, daily_budget: int = DAILY_BUDGET) -> DataFrame:
    """Keep each day's first ``daily_budget`` offers in crawl order, adding ``queue_pos`` and the day's ``n_new``."""
    top_offers = top_n_per_key(offers, ["scrap_date"], CRAWL_ORDER, daily_budget)
    return top_offers.withColumnsRenamed({"place": "queue_pos", "n_rows": "n_new"})


def replay_intakes(offers: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return the rows that sequential daily runs would ingest. Expects at most one row per offer and day.

    Once ingested, an offer is skipped for ``lookback_days``. Offers are independent of each other, so all days
    are processed in a single shuffle by folding over each offer's rows in date order.
    """

    def append_if_due(acc: Column, row: Column) -> Column:
        days_since_intake = datediff(
            row["scrap_date"], try_element_at(acc, lit(-1))["scrap_date"]
        )
        return when(days_since_intake <= lookback_days, acc).otherwise(
            concat(acc, array(row))
        )

    non_key_columns = [
        name for name in offers.columns if name not in ("offer_id", "scrap_date")
    ]
    sorted_rows = sort_array(collect_list(struct("scrap_date", *non_key_columns)))
    intakes = aggregate("days", F.slice("days", 1, 0), append_if_due)
    return (
        offers.groupBy("offer_id")
        .agg(sorted_rows.alias("days"))
        .select("offer_id", posexplode(intakes).alias("position", "intake"))
        .select("offer_id", (col("position") + 1).alias("intake_no"), "intake.*")
    )


def attach_pages(offers: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add the ``fetch_id`` of the latest successful fetch of each offer's URL, or null if there is none."""
    offers = materialize(offers)
    return offers.join(
        get_latest_fetches(prefilter_fetches(fetch_log, offers)), "url", "left"
    )


def enrich_with_details(
    offers: DataFrame, pages: DataFrame, fields: Mapping[str, Field] = DETAIL_FIELDS
) -> DataFrame:
    """Join page details to the materialized output of ``attach_pages``, dropping offers without a page.

    Only referenced pages are parsed, once each across all days. The result includes ``fetch_id`` and ``failed_fields``.
    """
    details = extract_details(
        filter_pages_by_fetch_id(pages, offers),
        fields,
        ["fetch_id"],
        with_failures=True,
    )
    # Without a join hint, the planner would estimate the size of the extracted fields from the compressed pages.
    enriched = details.join(broadcast_if_small(offers), "fetch_id")
    return enriched.select(
        *fields,
        "url",
        "date_added_raw",
        "offer_id",
        "scrap_date",
        "fetch_id",
        "failed_fields",
    )

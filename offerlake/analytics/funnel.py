"""Ingestion funnel metrics: offers listed on the job board, dropped, and loaded into the history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    sequence,
    stack,
    trunc,
    when,
)

from offerlake import schemas
from offerlake.functions.identity import offer_id
from offerlake.functions.measures import n_offers, total
from offerlake.operators.current import get_current_offers
from offerlake.operators.details import (
    filter_pages_by_fetch_id,
    extract_details,
    prefilter_fetches,
)
from offerlake.operators.intake import (
    LOOKBACK_DAYS,
    attach_pages,
    extract_keyed_listings,
    find_new_offers,
    get_offer_loads,
)
from offerlake.sources.archive import PageArchive
from offerlake.sources.scratch import materialize

RUN_COUNTS = (
    "n_raw",
    "n_urls",
    "n_offers",
    "n_known",
    "n_new",
    "n_enriched",
    "n_blank",
)


def missing_pages(offers: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return new-offer URLs with no page in the ``build_fetch_log`` output, the days they were needed and the reason."""
    date_aggs = [
        F.min("scrap_date").alias("first_day"),
        F.max("scrap_date").alias("last_day"),
        count("*").alias("n_days"),
    ]
    required_urls = materialize(offers.groupBy("url", "offer_id").agg(*date_aggs))
    fetch_aggs = [count_if("has_html").alias("n_pages"), count("*").alias("n_failed")]
    attempts = prefilter_fetches(fetches, required_urls).groupBy("url").agg(*fetch_aggs)
    url_stats = required_urls.join(attempts, "url", "left").fillna(
        {"n_pages": 0, "n_failed": 0}
    )
    reason = when(col("n_failed") == 0, "never_fetched").otherwise("fetch_failed")
    return url_stats.where("n_pages = 0").drop("n_pages").withColumn("reason", reason)


def known_offers_daily(history: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Count the distinct offer ids in the lookback window of each ``scrap_date``."""
    # Each load's interval ends at its lookback limit or the offer's next load, so an offer's intervals never overlap.
    next_load = lead("scrap_date").over(
        Window.partitionBy("offer_id").orderBy("scrap_date")
    )
    intervals = get_offer_loads(history).select(
        date_add("scrap_date", 1).alias("since"),
        least(date_add("scrap_date", lookback), next_load).alias("until"),
    )
    interval_counts = (
        intervals.where("since <= until").groupBy("since", "until").count()
    )
    daily = interval_counts.withColumn(
        "scrap_date", explode(sequence("since", "until"))
    )
    return daily.groupBy("scrap_date").agg(F.sum("count").alias("n_known"))


def listed_daily(raw: DataFrame) -> DataFrame:
    """Count raw listings, distinct URLs and distinct offers per day.

    Offers stay listed for weeks, so pivoting counts by weekday shuffles each URL or id once per week instead of daily.
    """
    week = trunc("scrap_date", "week").alias("week")
    weekdays = range(7)
    # Listings with a null date are counted under Monday of a null week.
    weekday = coalesce(F.weekday("scrap_date"), lit(0))
    url_counts = raw.groupBy(week, "url").agg(
        *(count_if(weekday == n).alias(f"n_cards_{n}") for n in weekdays)
    )
    offer_counts = url_counts.groupBy("week", offer_id("url").alias("offer_id")).agg(
        *(F.sum(f"n_cards_{n}").alias(f"n_raw_{n}") for n in weekdays),
        *(count_if(col(f"n_cards_{n}") > 0).alias(f"n_urls_{n}") for n in weekdays),
    )
    stack_cols = (
        column
        for n in weekdays
        for column in (date_add("week", n), f"n_raw_{n}", f"n_urls_{n}")
    )
    daily = offer_counts.select(
        "offer_id",
        stack(lit(len(weekdays)), *stack_cols).alias("scrap_date", "n_raw", "n_urls"),
    )
    by_date = daily.where("n_raw > 0").groupBy("scrap_date")
    return by_date.agg(
        total("n_raw"), total("n_urls"), count("offer_id").alias("n_offers")
    )


def _enriched_daily(offers: DataFrame, archive: PageArchive) -> DataFrame:
    offer_fetches = attach_pages(offers.select("scrap_date", "url"), archive.fetches)
    fetch_counts = materialize(offer_fetches.groupBy("scrap_date", "fetch_id").count())
    is_blank = expr(
        " AND ".join(f"{name} IS NULL" for name in schemas.DETAILS.names)
    ).alias("is_blank")
    pages = filter_pages_by_fetch_id(archive.holding(fetch_counts), fetch_counts)
    parsed = extract_details(pages, keep=["fetch_id"]).select("fetch_id", is_blank)
    return (
        fetch_counts.join(parsed, "fetch_id", "left")
        .groupBy("scrap_date")
        .agg(
            expr("sum(count) AS n_new"),
            expr("sum(count) FILTER (WHERE fetch_id IS NOT NULL) AS n_enriched"),
            expr("sum(count) FILTER (WHERE is_blank) AS n_blank"),
        )
    )


def run_counts(
    raw: DataFrame,
    history: DataFrame,
    archive: PageArchive,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count records at each funnel stage, from raw rows to enriched offers, for each day with listings."""
    stage_counts = (
        listed_daily(raw)
        .unionByName(known_offers_daily(history, lookback), allowMissingColumns=True)
        .unionByName(
            _enriched_daily(find_new_offers(raw, history, lookback), archive),
            allowMissingColumns=True,
        )
    )
    return (
        stage_counts.groupBy("scrap_date")
        .agg(*map(total, RUN_COUNTS))
        .where("n_raw > 0")
    )


def intake_coverage(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Report how many offers were loaded and their load lag in days, grouped by the date they were first listed."""
    listed = (
        extract_keyed_listings(raw)
        .groupBy("offer_id")
        .agg(F.min("scrap_date").alias("first_seen"))
    )
    loaded = history.groupBy("offer_id").agg(F.min("scrap_date").alias("first_load"))
    lag = datediff("first_load", "first_seen")
    return (
        listed.join(loaded, "offer_id", "left")
        .groupBy("first_seen")
        .agg(
            n_offers(),
            count_if(lag < 0).alias("n_loaded_before"),
            count_if(lag >= 0).alias("n_loaded"),
            count_if(lag.isNull()).alias("n_never_loaded"),
            avg(when(lag >= 0, lag)).alias("avg_lag_days"),
            F.max(when(lag >= 0, lag)).alias("max_lag_days"),
        )
    )


def offer_lifecycle(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per listed or loaded offer with its lifecycle dates and ``status``.

    ``gone_on`` is the first crawl day after the offer was last listed. ``valid_until`` comes from its latest load and
    is null if it had already passed at load time. A delisted offer is ``withdrawn`` if it was gone by that date,
    ``overran`` if it was seen after that date, and ``expired`` otherwise.
    """
    listed = extract_keyed_listings(raw).groupBy("offer_id")
    listed = listed.agg(
        F.min("scrap_date").alias("first_seen"), F.max("scrap_date").alias("last_seen")
    )
    # At most one row per calendar day, so the global sort and broadcast are cheap.
    crawls = raw.select(col("scrap_date").alias("last_seen")).distinct()
    crawls = crawls.withColumn(
        "gone_on", lead("last_seen").over(Window.orderBy("last_seen"))
    )

    first_loads = history.groupBy("offer_id").agg(
        F.min("scrap_date").alias("first_loaded")
    )
    expiry = "if(valid_until >= scrap_date, valid_until, null) AS valid_until"
    loaded = (
        get_current_offers(history)
        .selectExpr("offer_id", expiry)
        .join(first_loads, "offer_id")
    )
    status = (
        when(isnull("first_seen"), "not_seen")
        .when(isnull("gone_on"), "listed")
        .when(isnull("valid_until"), "gone")
        .when(col("gone_on") <= col("valid_until"), "withdrawn")
        .when(col("last_seen") > col("valid_until"), "overran")
        .otherwise("expired")
    )
    offers = listed.join(broadcast(crawls), "last_seen").join(
        loaded, "offer_id", "full"
    )
    date_cols = ("first_seen", "last_seen", "gone_on", "first_loaded", "valid_until")
    return offers.select("offer_id", *date_cols, status.alias("status"))

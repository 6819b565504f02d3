"""Listing duration, churn and volume metrics from daily job board snapshots.

Listings are partially aggregated into a set of days per offer before the shuffle. However often an offer is
listed, its reducer receives at most one value per calendar day from each map task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    product,
    row_number,
    sort_array,
)

from offerlake.functions.identity import offer_id
from offerlake.operators.intake import extract_keyed_listings

# 2^14 registers: about 8 KB per day, with a standard error below 1%.
SKETCH_PRECISION = 14
WINDOW_DAYS = (1, 7, 45)


def _crawl_days(raw: DataFrame) -> DataFrame:
    """Return one row per crawl day with its sequence number (``day_no``) and the previous and next crawl days."""
    date_window = Window.orderBy("scrap_date")
    adjacent_days = {
        "day_before": lag("scrap_date").over(date_window),
        "day_after": lead("scrap_date").over(date_window),
    }
    return (
        raw.select("scrap_date")
        .distinct()
        .withColumns({"day_no": row_number().over(date_window), **adjacent_days})
    )


def _listed_days(raw: DataFrame) -> DataFrame:
    """Return one row per offer and listed day, with its count of ``earlier_days`` and previous date (``seen_before``)."""
    offers = (
        extract_keyed_listings(raw)
        .groupBy("offer_id")
        .agg(sort_array(collect_set("scrap_date")).alias("days"))
    )
    offer_days = offers.select(
        "*", posexplode("days").alias("earlier_days", "scrap_date")
    )
    return offer_days.withColumn(
        "seen_before", get("days", col("earlier_days") - 1)
    ).drop("days")


def listing_spells(raw: DataFrame) -> DataFrame:
    """Return each offer's spells (runs of consecutive crawl days). A day with no crawl does not end a spell."""
    # The crawl calendar has at most one row per day, so it is small enough to broadcast.
    listed = _listed_days(raw).join(broadcast(_crawl_days(raw)), "scrap_date")
    # Gaps and islands: the number of crawl days an offer has missed so far is constant within a spell.
    spells = listed.groupBy("offer_id", col("day_no") - col("earlier_days")).agg(
        F.min("scrap_date").alias("first_day"),
        F.max("scrap_date").alias("last_day"),
        count("*").alias("n_days"),
        bool_or(isnull("day_after")).alias("still_listed"),
    )
    spell_no = (
        row_number()
        .over(Window.partitionBy("offer_id").orderBy("first_day"))
        .alias("spell_no")
    )
    return spells.select(
        "offer_id", spell_no, "first_day", "last_day", "n_days", "still_listed"
    )


def listing_survival(raw: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for listing duration, measured in crawl days.

    Ongoing spells are right-censored, so a simple mean would underestimate duration. The risk set for a duration
    contains the spells that ended at that duration or were observed to last longer; durations with an empty risk set
    are omitted. Spells that began on the first crawl day are excluded because their true start is unknown.
    """
    first_crawl = raw.agg(F.min("scrap_date")).scalar()
    durations = (
        listing_spells(raw)
        .where(col("first_day") > first_crawl)
        .groupBy("n_days")
        .agg(
            count("*").alias("n_spells"),
            count_if(~col("still_listed")).alias("n_ended"),
        )
    )
    # There is at most one duration per crawl day, so unpartitioned windows are safe.
    n_longer = F.sum("n_spells").over(Window.orderBy(desc("n_days"))) - col("n_spells")
    at_risk = durations.withColumn("n_at_risk", n_longer + col("n_ended")).where(
        "n_at_risk > 0"
    )
    survival_prob = product(1 - col("n_ended") / col("n_at_risk")).over(
        Window.orderBy("n_days")
    )
    return at_risk.select(
        "n_days", "n_at_risk", "n_ended", survival_prob.alias("share_surviving")
    )


def listing_churn(raw: DataFrame) -> DataFrame:
    """Count new, retained, returning and removed offers in each snapshot relative to the previous one."""
    transitions = _listed_days(raw).groupBy("scrap_date", "seen_before").count()
    daily = (
        _crawl_days(raw)
        .join(transitions, "scrap_date", "left")
        .fillna({"count": 0})
        .groupBy("scrap_date")
        .agg(
            expr("sum(count) AS n_listed"),
            expr("sum(if(seen_before IS NULL, count, 0)) AS n_first"),
            expr("sum(if(seen_before = day_before, count, 0)) AS n_stayed"),
        )
    )
    n_gone = lag("n_listed", 1, 0).over(Window.orderBy("scrap_date")) - col("n_stayed")
    return daily.withColumns(
        {"n_returned": expr("n_listed - n_first - n_stayed"), "n_gone": n_gone}
    )


def daily_sketches(raw: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Return the daily count of listings with an offer id and a HyperLogLog sketch of those ids."""
    listings = raw.select("scrap_date", offer_id("url").alias("offer_id"))
    return listings.groupBy("scrap_date").agg(
        count("offer_id").alias("n_cards"),
        hll_sketch_agg("offer_id", precision).alias("sketch"),
    )


def approx_listed_offers(
    sketches: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Merge ``daily_sketches`` into listing counts and approximate distinct offers over each day's trailing windows."""
    windowed = (
        sketches.withColumn("window_days", explode(lit(list(windows))))
        .withColumn("age", expr("explode(sequence(0, window_days - 1))"))
        .withColumn("scrap_date", date_add("scrap_date", "age"))
    )
    merged = windowed.groupBy("scrap_date", "window_days").agg(
        F.sum("n_cards").alias("n_cards"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_offers"),
        (F.min("age") == 0).alias("is_crawl_day"),
    )
    return merged.where("is_crawl_day").drop("is_crawl_day")

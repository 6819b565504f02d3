"""Dashboard metrics: offers aggregated by salary bucket, region, employer and time period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    grouping,
    isnotnull,
    lit,
    pmod,
    posexplode,
    struct,
    trunc,
    try_divide,
    when,
)

from offerlake.functions.measures import n_offers, pay_summary, pay_totals, total
from offerlake.functions.text import distinct_entries, empty_to_null

DASHBOARD_FILTERS = (
    "posted_month",
    "location_region",
    "specialization_general",
    "position_level",
)
WORK_TERMS = ("work_mode", "contract_type", "work_schedule", "position_level")


def with_posted_month(offers: DataFrame) -> DataFrame:
    """Add ``posted_month``, the posting date truncated to the first day of the month."""
    return offers.withColumn("posted_month", trunc("date_added", "month"))


def with_known_region(offers: DataFrame) -> DataFrame:
    """Convert empty regions to null. Older loads stored an unknown region as an empty string."""
    return offers.withColumn("location_region", empty_to_null("location_region"))


def salary_distribution(offers: DataFrame, width: int = 5_000) -> DataFrame:
    """Count offers per monthly salary bucket."""
    floored_salary = floor("salary_equiv_monthly")
    bucket = (floored_salary - pmod(floored_salary, lit(width))).alias("bucket_from")
    return (
        offers.where("salary_equiv_monthly IS NOT NULL").groupBy(bucket).agg(n_offers())
    )


def offers_by_region(offers: DataFrame) -> DataFrame:
    """Count offers per region, grouping unknown regions under null."""
    return with_known_region(offers).groupBy("location_region").agg(n_offers())


def offers_per_company(offers: DataFrame) -> DataFrame:
    """Count offers per employer name, without normalizing the names."""
    return offers.groupBy("company_name").agg(n_offers())


def posting_trend(
    offers: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Count new postings per period at each grain: day, week (starting Monday), month, quarter or year."""
    daily = offers.where("date_added IS NOT NULL").groupBy("date_added").agg(n_offers())
    period_starts = {
        grain: col("date_added") if grain == "day" else trunc("date_added", grain)
        for grain in grains
    }
    periods = daily.withColumns(period_starts).unpivot(
        "n_offers", list(grains), "grain", "period"
    )
    return periods.groupBy("grain", "period").agg(total("n_offers"))


def work_terms_trend(offers: DataFrame) -> DataFrame:
    """Compute the monthly share of offers by work mode, contract type, schedule and seniority level."""
    dated = with_posted_month(offers.where("date_added IS NOT NULL"))
    terms = dated.unpivot("posted_month", list(WORK_TERMS), "field_name", "class_name")
    counts = terms.groupBy("posted_month", "field_name", "class_name").agg(n_offers())
    monthly_total = F.sum("n_offers").over(
        Window.partitionBy("posted_month", "field_name")
    )
    return counts.withColumn("offer_share", col("n_offers") / monthly_total)


def dashboard_summary(offers: DataFrame) -> DataFrame:
    """Aggregate offer counts and salaries for every combination of dashboard filters, identified by ``grouped_by``."""
    # The cube expands each input row 16 times, so pre-aggregate to the finest grain first.
    pre_aggregated = (
        with_known_region(with_posted_month(offers))
        .groupBy(*DASHBOARD_FILTERS)
        .agg(*pay_totals())
    )
    active_filters = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in DASHBOARD_FILTERS)
    )
    grouped_by = (
        when(active_filters != "", active_filters)
        .otherwise("total")
        .alias("grouped_by")
    )
    summary = pre_aggregated.cube(*DASHBOARD_FILTERS).agg(grouped_by, *pay_summary())
    return summary.select(
        "grouped_by", *DASHBOARD_FILTERS, "n_offers", "n_salaries", "avg_salary"
    )


def company_profiles(offers: DataFrame) -> DataFrame:
    """Summarize each employer's offer count, cities, remote work, salaries, posting date range and top technology.

    Each offer is counted once under its city and once under each of its tags, in a single pass. The city
    groups sum to the employer's totals, and the tag groups determine its most frequent technology.
    """
    tags = coalesce(distinct_entries("technologies_required"), array())
    city_and_tags = concat(array(empty_to_null("location_city")), tags)
    groups = (
        offers.where("company_name IS NOT NULL")
        .select("*", posexplode(city_and_tags).alias("position", "value"))
        .groupBy("company_name", (col("position") == 0).alias("is_city"), "value")
        .agg(
            *pay_totals(),
            count_if(col("work_mode") == "remote").alias("n_remote"),
            F.min("date_added").alias("first_posted"),
            F.max("date_added").alias("last_posted"),
        )
    )
    is_city = col("is_city")

    def sum_over_cities(column: str) -> Column:
        return F.sum(when(is_city, col(column)))

    top_tag = F.min(when(~is_city, struct(-col("n_offers"), "value")))["value"]
    return groups.groupBy("company_name").agg(
        sum_over_cities("n_offers").alias("n_offers"),
        count_if(is_city & isnotnull("value")).alias("n_cities"),
        sum_over_cities("n_remote").alias("n_remote"),
        sum_over_cities("n_salaries").alias("n_salaries"),
        try_divide(sum_over_cities("salary_sum"), sum_over_cities("n_salaries")).alias(
            "avg_salary"
        ),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
        top_tag.alias("top_technology"),
    )

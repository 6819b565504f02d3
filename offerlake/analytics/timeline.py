"""Time-series analytics on the offer history: growth, load gaps and point-in-time market snapshots.

Unpartitioned windows in this module only run on data already aggregated to one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_add,
    dayofweek,
    expr,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from offerlake.functions.measures import pay_totals, total
from offerlake.operators.current import get_current_offers, latest_first_order
from offerlake.operators.ranking import first_per_key

VERSIONED_COLUMNS = (
    "job_title",
    "company_name",
    "work_mode",
    "salary_min",
    "salary_max",
)


def _calendar(history: DataFrame) -> DataFrame:
    """Build a date spine with every ``calendar_day`` from the first load to the last."""
    return history.selectExpr(
        "explode(sequence(min(scrap_date), max(scrap_date))) AS calendar_day"
    )


def history_stats(history: DataFrame) -> DataFrame:
    """Count rows, distinct offers, new offers and reloaded offers per load date, with running totals."""
    loads = history.groupBy("offer_id", "scrap_date").count()
    first_day = F.min("scrap_date").over(Window.partitionBy("offer_id"))
    daily_counts = (
        loads.withColumn("first_day", first_day)
        .groupBy("scrap_date")
        .agg(
            F.sum("count").alias("n_rows"),
            count("offer_id").alias("n_offers"),
            expr("count(offer_id) FILTER (WHERE scrap_date = first_day) AS n_first"),
        )
    )
    cumulative_window = Window.orderBy("scrap_date")
    return daily_counts.withColumns(
        {
            "n_reloaded": col("n_offers") - col("n_first"),
            "total_rows": F.sum("n_rows").over(cumulative_window),
            "total_offers": F.sum("n_first").over(cumulative_window),
        }
    )


def load_volume_alerts(
    history: DataFrame, n_weeks: int = 4, threshold_factor: float = 2.0
) -> DataFrame:
    """Flag days to backfill by comparing row counts with the same-weekday mean of the previous ``n_weeks``."""
    loaded_rows = history.selectExpr("scrap_date AS calendar_day", "1 AS n_rows")
    rows_by_day = loaded_rows.unionByName(
        _calendar(history), allowMissingColumns=True
    ).groupBy("calendar_day")
    weekday_window = (
        Window.partitionBy(dayofweek("calendar_day"))
        .orderBy("calendar_day")
        .rowsBetween(-n_weeks, -1)
    )
    n_rows = col("n_rows")
    baseline = col("usual_rows")
    status = (
        when(n_rows == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(n_rows < baseline / threshold_factor, "low")
        .when(n_rows > baseline * threshold_factor, "high")
        .otherwise("ok")
    )
    return (
        rows_by_day.agg(total("n_rows"))
        .withColumn("usual_rows", avg(when(n_rows > 0, n_rows)).over(weekday_window))
        .withColumn("status", status)
    )


def open_offers_daily(history: DataFrame) -> DataFrame:
    """Count open, newly opened and expiring offers for each day in the history's date range.

    Each offer emits a start and an end event instead of one row per day, so cost is independent of its duration.
    """
    events = (
        get_current_offers(history)
        .where("date_added <= valid_until")
        .selectExpr(
            "stack(2, date_added, 1, 0, valid_until, 0, 1) AS (calendar_day, n_opened, n_expiring)"
        )
    )
    daily_counts = (
        events.unionByName(
            _calendar(history).withColumn("in_span", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("calendar_day")
        .agg(total("n_opened"), total("n_expiring"), F.max("in_span").alias("in_span"))
    )
    n_open_at_day_end = F.sum(col("n_opened") - col("n_expiring")).over(
        Window.orderBy("calendar_day")
    )
    open_counts = daily_counts.withColumn(
        "n_open", n_open_at_day_end + col("n_expiring")
    )
    return open_counts.where("in_span").select(
        "calendar_day", "n_open", "n_opened", "n_expiring"
    )


def month_end_snapshots(history: DataFrame) -> DataFrame:
    """Count known and open offers per job type as of each month end, using only data loaded by that date."""
    monthly = history.where("offer_id IS NOT NULL").withColumn(
        "month", trunc("scrap_date", "month")
    )
    next_month = lead("month").over(Window.partitionBy("offer_id").orderBy("month"))
    # Pre-aggregate rows with the same validity interval before exploding the intervals into months.
    intervals = (
        first_per_key(monthly, ["offer_id", "month"], latest_first_order())
        .withColumns(
            {
                "replaced_in": next_month,
                "closed_in": trunc(date_add("valid_until", 1), "month"),
            }
        )
        .groupBy("specialization_general", "month", "replaced_in", "closed_in")
        .agg(*pay_totals())
    )
    last_month = history.agg(trunc(F.max("scrap_date"), "month")).scalar()
    return (
        intervals.withColumn(
            "until", coalesce(add_months("replaced_in", -1), last_month)
        )
        .withColumn("month", expr("explode(sequence(month, until, INTERVAL 1 MONTH))"))
        .withColumn("is_open", expr("month < closed_in"))
        .groupBy(last_day("month").alias("snapshot_day"), "specialization_general")
        .agg(
            expr("sum(n_offers) AS n_known"),
            expr("sum(if(is_open, n_offers, 0)) AS n_open"),
            try_divide(
                expr("sum(salary_sum) FILTER (WHERE is_open)"),
                expr("sum(n_salaries) FILTER (WHERE is_open)"),
            ).alias("avg_open_salary"),
        )
    )


def offer_versions(
    history: DataFrame, tracked_cols: Sequence[str] = VERSIONED_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 offer versions, starting a new version whenever a load changes any of ``tracked_cols``."""
    loads = first_per_key(
        history.where("offer_id IS NOT NULL"), ["offer_id", "scrap_date"], ["url"]
    )
    offer_window = Window.partitionBy("offer_id").orderBy("scrap_date")
    tracked_values = struct(*tracked_cols)
    changes = loads.withColumns(
        {
            "is_same": tracked_values.eqNullSafe(
                lag(tracked_values).over(offer_window)
            ),
            "load_no": row_number().over(offer_window),
            "after_last": count("*").over(Window.partitionBy("offer_id")) + 1,
        }
    ).where("NOT is_same")
    return changes.select(
        "offer_id",
        row_number().over(offer_window).alias("version_no"),
        col("scrap_date").alias("version_from"),
        lead("scrap_date").over(offer_window).alias("version_to"),
        (
            coalesce(lead("load_no").over(offer_window), "after_last") - col("load_no")
        ).alias("n_loads"),
        *tracked_cols,
    )

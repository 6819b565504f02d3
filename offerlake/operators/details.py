"""Extract raw offer fields from fetched offer pages."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    size,
    to_date,
    try_divide,
)

from offerlake.operators.board import DETAIL_FIELDS
from offerlake.operators.extraction import Field, extract_fields
from offerlake.operators.skew import (
    MAX_BROADCAST_BYTES_KEY,
    fits_broadcast,
    get_size_limit,
)

_BYTES_PER_ID = 56


def drop_failed_pages(pages: DataFrame) -> DataFrame:
    """Drop fetches with no response. Empty or unrendered pages are kept and yield null fields."""
    return pages.where("html IS NOT NULL")


def build_fetch_log(pages: DataFrame) -> DataFrame:
    """Return the fetch metadata needed to select pages: ``url``, ``fetch_id`` and ``has_html``."""
    return pages.select("url", "fetch_id", isnotnull("html").alias("has_html"))


def prefilter_fetches(fetch_log: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter the fetch log to URLs in the materialized ``targets``, unless they are too large to broadcast."""
    urls = targets.select("url")
    return (
        fetch_log.join(broadcast(urls), "url", "left_semi")
        if fits_broadcast(urls)
        else fetch_log
    )


def get_latest_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return the ``fetch_id`` of the latest successful fetch for each URL."""
    return (
        fetch_log.where("has_html")
        .groupBy("url")
        .agg(F.max("fetch_id").alias("fetch_id"))
    )


def filter_pages_by_fetch_id(
    pages: DataFrame, selected_fetches: DataFrame
) -> DataFrame:
    """Return the pages whose ``fetch_id`` is in the materialized table ``selected_fetches``.

    Fetch IDs increase over time, so a range filter lets a daily run skip files from other days. The IDs are
    counted and broadcast if they fit the size limit, which avoids shuffling the pages.
    """
    ids = selected_fetches.select("fetch_id").dropna()
    n_ids, min_id, max_id = ids.agg(
        count("*"), F.min("fetch_id"), F.max("fetch_id")
    ).first()
    pages_in_range = pages.where(col("fetch_id").between(min_id, max_id))
    can_broadcast = n_ids * _BYTES_PER_ID <= get_size_limit(
        pages.sparkSession, MAX_BROADCAST_BYTES_KEY
    )
    return pages_in_range.join(
        ids.hint("broadcast" if can_broadcast else "merge"), "fetch_id", "left_semi"
    )


def extract_details(
    pages: DataFrame,
    fields: Mapping[str, Field] = DETAIL_FIELDS,
    keep: Sequence[str] = ("fetch_id", "url"),
    with_failures: bool = False,
) -> DataFrame:
    """Extract one record per successful fetch, optionally listing extraction failures in ``failed_fields``."""
    return extract_fields(drop_failed_pages(pages), fields, keep, with_failures)


def store_and_track_failures[T](
    records: DataFrame, write_fn: Callable[[DataFrame], T]
) -> tuple[T, DataFrame | None]:
    """Write records without ``failed_fields``. Return the write result and the failed records (``None`` if none).

    Failures are rare, so they are only counted during the write; retrieving them takes a second pass.
    """
    observation = Observation()
    has_failed = size("failed_fields") > 0
    result = write_fn(
        records.observe(observation, count_if(has_failed).alias("n_failed")).drop(
            "failed_fields"
        )
    )
    return result, (
        records.where(has_failed) if observation.get.get("n_failed") else None
    )


def compute_extraction_coverage(
    pages: DataFrame, fields: Mapping[str, Field] = DETAIL_FIELDS
) -> DataFrame:
    """Compute each field's fill rate per fetch day. A sudden drop indicates a page layout change."""
    fetches = pages.withColumns(
        {"fetch_day": to_date("fetched_at"), "failed": isnull("html")}
    )
    daily_counts = (
        extract_fields(fetches, fields, ["fetch_day", "failed"])
        .groupBy("fetch_day")
        .agg(
            count_if(~col("failed")).alias("n_pages"),
            count_if("failed").alias("n_failed"),
            *(count(name).alias(name) for name in fields),
        )
    )
    field_counts = daily_counts.unpivot(
        ["fetch_day", "n_pages", "n_failed"], list(fields), "field_name", "n_filled"
    )
    fill_rate = try_divide("n_filled", "n_pages").alias("fill_rate")
    return field_counts.select(
        "fetch_day", "field_name", "n_pages", "n_failed", "n_filled", fill_rate
    )

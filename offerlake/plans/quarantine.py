"""Extract all fetched pages and quarantine failed, truncated or empty ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    size,
    when,
)

from offerlake.operators.board import BASE_URL, CARD_LAYOUT, DETAIL_FIELDS, CardLayout
from offerlake.operators.crawl import explode_cards, extract_cards
from offerlake.operators.extraction import Field, extract_fields
from offerlake.sources.files import overwrite_table
from offerlake.sources.scratch import materialize

_FETCH_STATUS_COLUMNS = ("fetch_id", "is_missing", "is_cut_short")


def _flag_incomplete_pages(pages: DataFrame) -> DataFrame:
    html = col("html")
    return pages.withColumns(
        {
            "is_missing": html.isNull(),
            "is_cut_short": html.rlike("(?i)<html") & ~html.rlike("(?i)</html>"),
        }
    )


def _build_quarantine_records(
    parsed: DataFrame, page_kind: str, n_values: Column, failed_fields: Column
) -> DataFrame:
    problem = (
        when(col("is_missing"), "fetch_failed")
        .when(size("failed_fields") > 0, "parse_failed")
        .when(col("is_cut_short"), "cut_short")
        .when(n_values == 0, "nothing_found")
    )
    return parsed.select(
        lit(page_kind).alias("page_kind"),
        "fetch_id",
        problem.alias("problem"),
        n_values.cast("long").alias("n_values"),
        failed_fields.alias("failed_fields"),
    ).where("problem IS NOT NULL")


def quarantine_pages(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    output_dir: str,
    base_url: str = BASE_URL,
    layout: CardLayout = CARD_LAYOUT,
    fields: Mapping[str, Field] = DETAIL_FIELDS,
) -> DataFrame:
    """Overwrite ``cards``, ``details`` and ``quarantine`` in ``output_dir`` and return the stored quarantine table.

    Each quarantine row has the fetch's first matching ``problem``, the number of cards or fields extracted and,
    for detail pages, the fields that failed to parse. Values extracted from quarantined pages are still written
    to ``cards`` and ``details``. Each page is parsed once.
    """
    listings = materialize(
        extract_cards(
            _flag_incomplete_pages(listing_pages), _FETCH_STATUS_COLUMNS, layout
        )
    )
    details = materialize(
        extract_fields(
            _flag_incomplete_pages(detail_pages),
            fields,
            [*_FETCH_STATUS_COLUMNS, "url"],
            with_failures=True,
        )
    )
    overwrite_table(
        explode_cards(listings, ["fetch_id"], base_url), output_dir, "cards"
    )
    overwrite_table(
        details.where("NOT is_missing").select("fetch_id", "url", *fields),
        output_dir,
        "details",
    )

    n_cards = coalesce(array_size("cards"), lit(0))
    n_fields = sum(isnotnull(name).cast("int") for name in fields)
    quarantined_listings = _build_quarantine_records(
        listings, "listing", n_cards, array().cast("array<string>")
    )
    quarantined_details = _build_quarantine_records(
        details, "detail", n_fields, col("failed_fields")
    )
    return overwrite_table(
        quarantined_listings.union(quarantined_details), output_dir, "quarantine"
    )

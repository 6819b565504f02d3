"""Collection job: extract daily raw listings from fetched result pages."""

import logging
from collections.abc import Collection
from datetime import date

from offerlake.operators.board import BASE_URL, CARD_LAYOUT, CardLayout
from offerlake.operators.crawl import MAX_PAGES, collect_listings, classify_crawl_pages
from offerlake.sources.scratch import materialize
from offerlake.sources.zones import Zone

log = logging.getLogger(__name__)


def collect_days(
    page_zone: Zone,
    raw_zone: Zone,
    days: Collection[date] | None = None,
    page_report: Zone | None = None,
    base_url: str = BASE_URL,
    layout: CardLayout = CARD_LAYOUT,
    max_pages: int = MAX_PAGES,
) -> dict[date, int]:
    """Overwrite the raw listings for ``days`` (default: all days with pages) and return the listing count per day.

    If ``page_report`` is given, each page's status and card count are written to it.
    """
    pages_df = classify_crawl_pages(page_zone.read(days), layout, max_pages)
    days = page_zone.days() if days is None else sorted(days)
    if page_report is not None:
        pages_df = materialize(pages_df)
        page_report.write(pages_df, days)
    raw_zone.write(
        collect_listings(pages_df, base_url), days, is_clustered=len(days) == 1
    )
    listing_counts = raw_zone.count_rows(days)
    for day, n_listings in listing_counts.items():
        log.info("Collected %d unique listings for %s", n_listings, day)
    return listing_counts

"""Extract raw listings from search result pages. A crawl covers the pages of one saved search on one day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from offerlake import schemas
from offerlake.functions.links import resolve_links
from offerlake.functions.text import empty_to_null
from offerlake.operators.board import BASE_URL, CARD_LAYOUT, CardLayout
from offerlake.operators.extraction import Field, extract_fields
from offerlake.operators.markup import Probe
from offerlake.operators.ranking import first_per_key

MAX_PAGES = 1000
CRAWL_KEY = ("scrap_date", "search_id")


def build_valid_cards_field(layout: CardLayout = CARD_LAYOUT) -> Field:
    """Build a field that extracts cards with a link and a title. ``card_pos`` is assigned before filtering."""
    probes = {
        "text": Probe(layout.link, strip=False, per=layout.card),
        "tooltip": Probe(layout.link, attribute="title", per=layout.card),
        "href": Probe(layout.link, attribute="href", per=layout.card),
        "company_raw": Probe(layout.company, strip=False, per=layout.card),
        "date_added_raw": Probe(layout.date_added, strip=False, per=layout.card),
    }

    def build_card(raw_card: Column, position: Column) -> Column:
        title = coalesce(empty_to_null(raw_card["text"]), raw_card["tooltip"])
        other_fields = (
            raw_card[name].alias(name)
            for name in ("company_raw", "date_added_raw", "href")
        )
        return struct(
            position.alias("card_pos"), title.alias("title_raw"), *other_fields
        )

    def build_valid_cards(*values: Column) -> Column:
        cards = transform(
            arrays_zip(*(value.alias(name) for name, value in zip(probes, values))),
            build_card,
        )
        return F.filter(
            cards, lambda card: (card["title_raw"] != "") & (card["href"] != "")
        )

    return Field(list(probes.values()), build_valid_cards)


def extract_cards(
    pages: DataFrame, keep: Sequence[str], layout: CardLayout = CARD_LAYOUT
) -> DataFrame:
    """Return each page's ``keep`` columns, its valid ``cards``, and any extraction failures in ``failed_fields``."""
    return extract_fields(
        pages, {"cards": build_valid_cards_field(layout)}, keep, with_failures=True
    )


def explode_cards(
    pages: DataFrame, keep: Sequence[str], base_url: str = BASE_URL
) -> DataFrame:
    """Explode the output of ``extract_cards`` into one row per card, with an absolute URL."""
    cards = pages.select(*keep, inline("cards"))
    return cards.withColumn("url", resolve_links(col("href"), base_url)).drop("href")


def extract_listings(
    pages: DataFrame, base_url: str = BASE_URL, layout: CardLayout = CARD_LAYOUT
) -> DataFrame:
    """Return one row per valid card of each successful fetch, with untrimmed text and an absolute URL."""
    fetched = pages.where("html IS NOT NULL")
    return explode_cards(
        extract_cards(fetched, ["fetch_id"], layout), ["fetch_id"], base_url
    )


def classify_crawl_pages(
    pages: DataFrame, layout: CardLayout = CARD_LAYOUT, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return one row per crawl page, with a ``status`` and the ``cards`` from its latest successful fetch.

    A crawl ends at its first fetched page without a valid card. Pages that fail to fetch or parse are skipped
    and do not end the crawl.
    """
    fetches = pages.withColumn("fetch_id", when(isnotnull("html"), col("fetch_id")))
    # Extract cards first to avoid shuffling the HTML.
    parsed = extract_cards(fetches, [*CRAWL_KEY, "page_no", "fetch_id"], layout)
    parsed = parsed.withColumn(
        "fetch_id", when(size("failed_fields") == 0, col("fetch_id"))
    )
    n_cards = when(isnotnull("fetch_id"), coalesce(array_size("cards"), lit(0))).cast(
        "long"
    )
    latest = first_per_key(
        parsed, [*CRAWL_KEY, "page_no"], [desc("fetch_id")]
    ).withColumn("n_cards", n_cards)

    page_no = col("page_no")
    is_out_of_range = ~page_no.between(1, max_pages)
    # Each out-of-range page gets its own window partition, so no partition exceeds ``max_pages`` rows.
    end_page = F.min(when(col("n_cards") == 0, page_no)).over(
        Window.partitionBy(*CRAWL_KEY, when(is_out_of_range, page_no))
    )
    status = (
        when(is_out_of_range, "out_of_range")
        .when(page_no > col("_end"), "after_end")
        .when(isnull("fetch_id"), "failed")
        .when(page_no == col("_end"), "end")
        .otherwise("kept")
    )
    return (
        latest.withColumn("_end", end_page)
        .withColumn("status", status)
        .drop("_end", "failed_fields")
    )


def take_pages_until_empty(classified_pages: DataFrame) -> DataFrame:
    """Filter the output of ``classify_crawl_pages`` to the valid pages before the end of each crawl."""
    return classified_pages.where("status = 'kept'")


def dedup_by_url(cards: DataFrame) -> DataFrame:
    """Deduplicate cards by URL within each crawl, keeping the first occurrence."""
    return first_per_key(cards, ["url", *CRAWL_KEY], ["page_no", "card_pos"])


def collect_listings(
    classified_pages: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Build raw listings from the output of ``classify_crawl_pages``, with one row per URL and crawl."""
    cards = explode_cards(
        take_pages_until_empty(classified_pages), [*CRAWL_KEY, "page_no"], base_url
    )
    return dedup_by_url(cards).select(*schemas.RAW.names)

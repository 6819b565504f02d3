"""The daily flow as loops over lists of dictionaries, one page and one day at a time."""

import re
from collections import defaultdict
from operator import itemgetter

from tests.support import plain_pages

crawl_order = itemgetter("scrap_date", "search_id", "page_no", "card_pos")


def select_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_by(rows, *names: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*names)(row)].append(row)
    return groups


def offer_id(url: str) -> str | None:
    return next(iter(re.findall(",oferta,([0-9]+)", url)), None)


def newest_answer(fetches: list[dict]) -> dict | None:
    return max(
        (fetch for fetch in fetches if fetch["html"] is not None),
        key=itemgetter("fetch_id"),
        default=None,
    )


def parse_listing_pages(listing_pages: list[dict]) -> tuple[list[dict], list[dict]]:
    """The status of every page, and the raw listings."""
    statuses, listings = [], {}
    for (day, search_id), fetches in group_by(
        listing_pages, "scrap_date", "search_id"
    ).items():
        has_ended = False
        for page_no, attempts in sorted(group_by(fetches, "page_no").items()):
            fetch = newest_answer(attempts)
            cards = plain_pages.cards(fetch["html"]) if fetch else []
            if not 1 <= page_no <= 1000:
                status = "out_of_range"
            elif has_ended:
                status = "after_end"
            elif fetch is None:
                status = "failed"
            else:
                status, has_ended = ("kept", False) if cards else ("end", True)
            page = {"scrap_date": day, "search_id": search_id, "page_no": page_no}
            counted = {
                "fetch_id": fetch and fetch["fetch_id"],
                "n_cards": fetch and len(cards),
                "status": status,
            }
            statuses.append(page | counted)
            for card in cards if status == "kept" else ():
                listings.setdefault((day, search_id, card["url"]), page | card)
    return statuses, list(listings.values())


def get_known_ids(history: list[dict], day) -> set[str]:
    return {
        row["offer_id"] for row in history if 1 <= (day - row["scrap_date"]).days <= 45
    } - {None}


def find_new_offers(raw: list[dict], history: list[dict]) -> list[dict]:
    found = []
    for day, cards in group_by(raw, "scrap_date").items():
        skipped = get_known_ids(history, day) | {None}
        for card in sorted(cards, key=crawl_order):
            if (key := offer_id(card["url"])) not in skipped:
                skipped.add(key)
                found.append(
                    select_columns(card, "url", "date_added_raw", "scrap_date")
                    | {"offer_id": key}
                )
    return found


def enrich(
    raw: list[dict], history: list[dict], detail_pages: list[dict]
) -> list[dict]:
    fetches = group_by(detail_pages, "url")
    paired = (
        (offer, newest_answer(fetches[offer["url"]]))
        for offer in find_new_offers(raw, history)
    )
    return [
        plain_pages.extract_details(page["html"]) | offer
        for offer, page in paired
        if page
    ]


def enrich_in_sequence(
    listing_pages: list[dict], history: list[dict], detail_pages: list[dict]
) -> list[dict]:
    """What daily runs enrich when each finds the history as the one before left it."""
    enriched = []
    for day, pages in sorted(group_by(listing_pages, "scrap_date").items()):
        loaded = enrich(parse_listing_pages(pages)[1], history, detail_pages)
        history = [row for row in history if row["scrap_date"] != day] + loaded
        enriched += loaded
    return enriched


def get_latest_details(detail_pages: list[dict]) -> list[dict]:
    newest = filter(None, map(newest_answer, group_by(detail_pages, "url").values()))
    return [
        select_columns(page, "url", "fetch_id")
        | plain_pages.extract_details(page["html"])
        for page in newest
    ]


def join_same_day_listings(raw: list[dict], detail_pages: list[dict]) -> list[dict]:
    listed = group_by(sorted(raw, key=crawl_order), "url", "scrap_date")
    return [
        select_columns(
            page | plain_pages.extract_details(page["html"]),
            "fetch_id",
            "url",
            "job_title",
        )
        | select_columns(card, "scrap_date", "date_added_raw")
        for page in detail_pages
        if page["html"] is not None
        for card in listed[page["url"], page["fetched_at"].date()][:1]
    ]


def get_current_offers(history: list[dict]) -> list[dict]:
    loads = group_by(
        (row for row in history if row["offer_id"] is not None), "offer_id"
    )
    return [
        min(rows, key=lambda row: (-row["scrap_date"].toordinal(), row["url"]))
        for rows in loads.values()
    ]


def tags(offer: dict, column: str = "technologies_required") -> set[str]:
    return set(filter(None, offer[column] or ()))

"""Compare HTML-parsing and approximate queries with pure-Python reference implementations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache

import pytest

from offerlake import schemas
from offerlake.queries import extraction, intake, jobs, market, streams
from tests.support import plain_flow, plain_pages
from tests.support.compare import (
    assert_same_rows,
    to_records,
    run_sql,
    parametrize_queries,
    table,
    values,
)
from tests.support.plain_flow import group_by, select_columns
from tests.support.rows import write_parquet


@cache
def parsed_pages(data_dir):
    successful_fetches = [
        fetch for fetch in table(data_dir, "detail_pages") if fetch["html"] is not None
    ]
    return [
        fetch | plain_pages.extract_details(fetch["html"])
        for fetch in successful_fetches
    ]


@cache
def enriched_offers(data_dir):
    return plain_flow.enrich(
        *(
            table(data_dir, name)
            for name in ("raw_listings", "offer_history", "detail_pages")
        )
    )


def daily_runs(data_dir, tmp_path):
    inputs = (
        table(data_dir, name)
        for name in ("listing_pages", "offer_history", "detail_pages")
    )
    write_parquet(
        tmp_path / "enriched_offers.parquet",
        plain_flow.enrich_in_sequence(*inputs),
        schemas.ENRICHED,
    )
    return run_sql(tmp_path, jobs.CURATED_OFFERS_SQL).to_pylist()


@parametrize_queries(extraction.extract_listings)
def test_extract_listings(result, data_dir):
    fetches = table(data_dir, "listing_pages")
    expected = [
        select_columns(fetch, "fetch_id") | card
        for fetch in fetches
        for card in plain_pages.cards(fetch["html"])
    ]
    assert_same_rows(result, expected)


@parametrize_queries(extraction.crawl_page_status)
def test_crawl_page_status(result, data_dir):
    statuses, _ = plain_flow.parse_listing_pages(table(data_dir, "listing_pages"))
    assert_same_rows(result, statuses)


@parametrize_queries(jobs.collect_listings)
def test_collect_listings(result, data_dir):
    _, listings = plain_flow.parse_listing_pages(table(data_dir, "listing_pages"))
    assert_same_rows(result, listings)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (extraction.extract_details, ["url", *schemas.DETAILS.names]),
        (
            extraction.extract_offer_fields,
            schemas.DETAILS.names[:4] + schemas.DETAILS.names[5:10],
        ),
        (extraction.extract_validity, ["valid_until_raw"]),
        (extraction.extract_offer_bullets, schemas.DETAILS.names[11:14]),
        (
            extraction.extract_offer_tags,
            ["specialization", "technologies_required", "technologies_optional"],
        ),
    ],
)
def test_extracts_detail_page_fields(result, data_dir, columns):
    assert result.column_names == ["fetch_id", *columns]
    assert_same_rows(
        result,
        [select_columns(page, *result.column_names) for page in parsed_pages(data_dir)],
    )


@parametrize_queries(extraction.extract_with_selectors)
def test_extract_with_selectors(result, data_dir):
    expected = [
        select_columns(page, "page_id") | plain_pages.extract_article(page["html"])
        for page in table(data_dir, "pages")
    ]
    assert_same_rows(result, expected)


@parametrize_queries(extraction.extraction_coverage)
def test_extraction_coverage(result, data_dir):
    expected = []
    for day, n_fetches in Counter(
        fetch["fetched_at"].date() for fetch in table(data_dir, "detail_pages")
    ).items():
        pages = [
            page for page in parsed_pages(data_dir) if page["fetched_at"].date() == day
        ]
        counts = {
            "fetch_day": day,
            "n_pages": len(pages),
            "n_failed": n_fetches - len(pages),
        }
        for name in schemas.DETAILS.names:
            n_filled = sum(page[name] is not None for page in pages)
            fill_rate = n_filled / len(pages) if pages else None
            expected.append(
                counts
                | {"field_name": name, "n_filled": n_filled, "fill_rate": fill_rate}
            )
    assert_same_rows(result, expected)


@parametrize_queries(jobs.enrich_offers)
def test_enrich_offers(result, data_dir):
    assert_same_rows(result, enriched_offers(data_dir))


@parametrize_queries(intake.run_counts)
def test_run_counts(result, data_dir):
    history = table(data_dir, "offer_history")
    enriched = group_by(enriched_offers(data_dir), "scrap_date")
    expected = [
        {
            "scrap_date": day,
            "n_raw": len(cards),
            "n_urls": len({card["url"] for card in cards}),
            "n_offers": len(
                {plain_flow.offer_id(card["url"]) for card in cards} - {None}
            ),
            "n_known": len(plain_flow.get_known_ids(history, day)),
            "n_new": len(plain_flow.find_new_offers(cards, history)),
            "n_enriched": len(enriched[day]),
            "n_blank": sum(
                all(row[name] is None for name in schemas.DETAILS.names)
                for row in enriched[day]
            ),
        }
        for day, cards in group_by(
            table(data_dir, "raw_listings"), "scrap_date"
        ).items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(jobs.run_day)
def test_run_day(result, data_dir, tmp_path):
    run_date = min(page["scrap_date"] for page in table(data_dir, "listing_pages"))
    expected = [
        row for row in daily_runs(data_dir, tmp_path) if row["scrap_date"] == run_date
    ]
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries(jobs.backfill_days)
def test_backfill_days(result, data_dir, tmp_path):
    assert_same_rows(result, daily_runs(data_dir, tmp_path))


@parametrize_queries(jobs.backfill_report)
def test_backfill_report(result, data_dir):
    history, expected = table(data_dir, "offer_history"), []
    for day, pages in sorted(
        group_by(table(data_dir, "listing_pages"), "scrap_date").items()
    ):
        statuses, listings = plain_flow.parse_listing_pages(pages)
        kept_pages, failed_pages = (
            group_by(statuses, "status")[status] for status in ("kept", "failed")
        )
        listed_ids = {plain_flow.offer_id(card["url"]) for card in listings} - {None}
        known_ids = plain_flow.get_known_ids(history, day)
        new_offers = plain_flow.find_new_offers(listings, history)
        loaded = plain_flow.enrich(listings, history, table(data_dir, "detail_pages"))
        history = [row for row in history if row["scrap_date"] != day] + loaded
        history_to_date = [row for row in history if row["scrap_date"] <= day]
        n_cards = sum(page["n_cards"] for page in kept_pages)
        expected.append(
            (
                day,
                len(kept_pages),
                len(failed_pages),
                n_cards,
                *map(
                    len,
                    (
                        listings,
                        listed_ids,
                        known_ids,
                        new_offers,
                        loaded,
                        history_to_date,
                    ),
                ),
            )
        )
    assert values(result, *schemas.RUN_LOG.names) == expected


@parametrize_queries(jobs.quarantine_pages)
def test_quarantine_pages(result, data_dir):
    parsers = {
        "listing": plain_pages.cards,
        "detail": lambda html: plain_pages.extract_details(html).values(),
    }
    expected = []
    for page_type, parse in parsers.items():
        for fetch in table(data_dir, f"{page_type}_pages"):
            html = fetch["html"] or ""
            n_values = sum(value is not None for value in parse(html))
            error_flags = {
                "fetch_failed": fetch["html"] is None,
                "cut_short": "<html" in html.lower() and "</html>" not in html.lower(),
                "nothing_found": n_values == 0,
            }
            expected += [
                (page_type, fetch["fetch_id"], reason, n_values, [])
                for reason in error_flags
                if error_flags[reason]
            ][:1]
    assert values(result, *result.column_names) == sorted(expected)


@parametrize_queries(market.similar_offers)
def test_similar_offers(result, data_dir):
    offers = [
        row | {"tags": plain_flow.tags(row)}
        for row in plain_flow.get_current_offers(table(data_dir, "offer_history"))
    ]
    matches, score_ratios = (
        group_by(to_records(result.sort_by("match_rank")), "offer_id"),
        [],
    )
    for level_offers in group_by(
        (row for row in offers if row["company_name"] is not None), "position_level"
    ).values():
        for offer in level_offers:
            candidates = (
                row
                for row in level_offers
                if row["company_name"] != offer["company_name"]
                and row["tags"] & offer["tags"]
            )
            jaccard_by_id = {
                row["offer_id"]: len(row["tags"] & offer["tags"])
                / len(row["tags"] | offer["tags"])
                for row in candidates
            }
            top_scores, actual = sorted(jaccard_by_id.values(), reverse=True)[
                :5
            ], matches.pop(offer["offer_id"], [])
            similarities = [row["similarity"] for row in actual]
            assert [row["match_rank"] for row in actual] == list(
                range(1, len(top_scores) + 1)
            )
            assert [
                jaccard_by_id.pop(row["similar_offer_id"]) for row in actual
            ] == sorted(similarities, reverse=True)
            score_ratios += [sum(similarities) / sum(top_scores)] if top_scores else []
    assert not matches
    assert sum(ratio >= 0.9 for ratio in score_ratios) >= 0.99 * len(score_ratios)


@parametrize_queries(streams.stream_extract_details)
def test_stream_extract_details(result, data_dir):
    expected = plain_flow.get_latest_details(table(data_dir, "detail_pages"))
    assert_same_rows(result, expected)


@parametrize_queries(streams.stream_attach_pages)
def test_stream_attach_pages(result, data_dir):
    expected = plain_flow.join_same_day_listings(
        table(data_dir, "raw_listings"), table(data_dir, "detail_pages")
    )
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries(intake.approx_listed_offers)
def test_approx_distinct_offer_counts_are_within_five_percent(result, data_dir):
    cards_by_day = group_by(table(data_dir, "raw_listings"), "scrap_date")
    ids_by_day = {
        day: list(
            filter(
                None, (plain_flow.offer_id(card["url"]) for card in cards_by_day[day])
            )
        )
        for day in cards_by_day
    }
    actual = to_records(result)
    windows = [(row["scrap_date"], row["window_days"]) for row in actual]
    assert sorted(windows) == [
        (day, window_days) for day in sorted(cards_by_day) for window_days in (1, 7, 45)
    ]
    for row, (window_end, window_days) in zip(actual, windows):
        window_ids = [
            offer_id
            for day in ids_by_day
            if 0 <= (window_end - day).days < window_days
            for offer_id in ids_by_day[day]
        ]
        assert row["n_cards"] == len(window_ids)
        assert row["approx_offers"] == pytest.approx(
            len(set(window_ids)), rel=0.05, abs=2 if window_ids else 0
        )


@parametrize_queries(market.approx_salary_quantiles)
def test_approx_quantiles_are_observed_salaries_within_one_percent_rank_error(
    result, data_dir
):
    salaries = defaultdict(list)
    for offer in plain_flow.get_current_offers(table(data_dir, "offer_history")):
        if offer["salary_equiv_monthly"] is not None:
            for tag in plain_flow.tags(offer):
                salaries[tag].append(offer["salary_equiv_monthly"])
    actual = to_records(result)
    assert sorted(row["technology"] for row in actual) == sorted(salaries)
    for row in actual:
        sorted_salaries = sorted(salaries[row["technology"]])
        assert row["n_salaries"] == len(sorted_salaries)
        assert row["salary_p10"] <= row["salary_p50"] <= row["salary_p90"]
        for percentile in (10, 50, 90):
            estimate = row[f"salary_p{percentile}"]
            ranks = range(
                bisect_left(sorted_salaries, estimate) + 1,
                bisect_right(sorted_salaries, estimate) + 1,
            )
            assert any(
                abs(rank - len(sorted_salaries) * percentile / 100)
                <= len(sorted_salaries) / 100 + 1
                for rank in ranks
            )


@parametrize_queries(market.approx_common_requirements)
def test_common_requirements_include_frequent_items_and_exclude_rare_items(
    result, data_dir
):
    counts = Counter()
    for offer in plain_flow.get_current_offers(table(data_dir, "offer_history")):
        counts.update(
            {
                line.lower().strip(" ")
                for line in plain_flow.tags(offer, "requirements_mandatory")
            }
            - {""}
        )
    tolerance = counts.total() / 1000
    approx_counts = dict(values(result, "requirement", "approx_offers"))
    assert {line for line, n in counts.items() if n >= 2 * tolerance} <= set(
        approx_counts
    )
    for line, estimate in approx_counts.items():
        assert counts[line] >= tolerance >= abs(estimate - counts[line])

"""Tests for the daily pipeline: reruns, failure recovery, enrichment budgets and backfills."""

from pathlib import Path

import pytest

from offerlake import schemas
from offerlake.plans import daily
from offerlake.plans.enrich import get_parse_failures_zone
from offerlake.sources.zones import MissingDayError
from tests.support.compare import values
from tests.support.rows import (
    LONG_UNCLOSED_LIST_HTML,
    day,
    make_detail_page,
    create_df,
    make_listing_page,
    make_offer,
    write_parquet,
)


class SimulatedFailure(Exception):
    """Injected error that simulates an interrupted run."""


def stop(*args, **kwargs):
    raise SimulatedFailure


@pytest.fixture
def lake(spark, tmp_path):
    """Return a data lake with detail pages for offers 1 to 5, where 4 is blank and 5 is a failed fetch."""
    detail_pages = [
        make_detail_page(1, 1),
        make_detail_page(2, 2),
        make_detail_page(3, 3),
        make_detail_page(4, 4, ""),
        make_detail_page(5, 5, None),
    ]
    write_parquet(
        tmp_path / "details" / "first [1].parquet", detail_pages, schemas.DETAIL_PAGES
    )
    return daily.DataLake(
        spark,
        str(tmp_path / "listings"),
        str(tmp_path / "details"),
        str(tmp_path / "lake"),
    )


def write_listing_pages(lake, offer_ids_by_day: dict[int, list[int]]):
    """Write one listing page per day offset, containing the given offer IDs."""
    pages = [
        make_listing_page(offset, 1, offer_ids, on=offset)
        for offset, offer_ids in offer_ids_by_day.items()
    ]
    lake.listing_pages.write(create_df(lake.spark, pages, schemas.LISTING_PAGES))


def read_loaded_offers(history) -> list[tuple[int, int]]:
    return [
        ((scrap_date - day()).days, int(offer_id))
        for scrap_date, offer_id in values(history.read(), "scrap_date", "offer_id")
    ]


def test_rerun_keeps_same_day_offers_and_adds_new_ones(spark, lake, history):
    history.replace_days(
        create_df(spark, [make_offer(1, -45), make_offer(2, -46)], schemas.CURATED)
    )
    write_listing_pages(lake, {0: [1, 2, 2, 5]})
    report = daily.run_day(lake, history, day())
    assert report.listings == {day(): 3}
    assert report.enriched == {
        day(): daily.EnrichReport(n_raw=3, n_known=1, n_new=2, n_enriched=1)
    }
    assert (report.n_curated, report.loaded.n_loaded, report.loaded.table.n_rows) == (
        1,
        1,
        3,
    )

    write_listing_pages(lake, {0: [1, 2, 3]})
    daily.run_day(lake, history, day())
    assert read_loaded_offers(history) == [(-46, 2), (-45, 1), (0, 2), (0, 3)]


def test_day_without_new_offers_writes_empty_partitions(spark, lake, history):
    history.replace_days(
        create_df(spark, [make_offer(1, -1), make_offer(9, 0)], schemas.CURATED)
    )
    write_listing_pages(lake, {0: [1]})
    daily.run_day(lake, history, day())
    assert read_loaded_offers(history) == [(-1, 1)]
    assert lake.enriched.days() == lake.curated.days() == [day()]


def test_day_without_listing_pages_raises(spark, lake, history):
    history.replace_days(create_df(spark, [make_offer(1, -1)], schemas.CURATED))
    write_listing_pages(lake, {0: [1]})
    with pytest.raises(MissingDayError):
        daily.run_day(lake, history, day(-1))
    assert read_loaded_offers(history) == [(-1, 1)]


def test_failure_at_any_stage_loads_nothing_and_retry_succeeds(
    lake, history, monkeypatch
):
    write_listing_pages(lake, {0: [1, 2]})
    for stage in ("collect_days", "enrich_days", "curate_days", "load_days"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(daily, stage, stop)
            daily.run_day(lake, history, day())
        assert read_loaded_offers(history) == []
    daily.run_day(lake, history, day())
    assert read_loaded_offers(history) == [(0, 1), (0, 2)]


def test_incremental_run_skips_unneeded_page_files_and_old_partitions(
    spark, lake, history, tmp_path
):
    history.replace_days(create_df(spark, [make_offer(9, -100)], schemas.CURATED))
    unneeded_path = write_parquet(
        tmp_path / "details" / "second.parquet",
        [make_detail_page(6, 6)],
        schemas.DETAIL_PAGES,
    )
    write_listing_pages(lake, {0: [1], 1: [2, 7]})
    daily.run_day(lake, history, day())

    # Corrupt these files so that the run fails if it reads any of them.
    for path in (
        Path(unneeded_path),
        *Path(history.location, f"scrap_date={day(-100)}").glob("*.parquet"),
    ):
        path.write_bytes(b"not parquet")
    write_parquet(
        tmp_path / "details" / "third.parquet",
        [make_detail_page(7, 7)],
        schemas.DETAIL_PAGES,
    )
    load_report = daily.run_day(lake, history, day(1)).loaded
    assert (load_report.n_loaded, load_report.table.n_rows) == (2, 4)


def test_falls_back_to_older_fetch_when_page_file_is_deleted(lake, history, tmp_path):
    newer_path = write_parquet(
        tmp_path / "details" / "second.parquet",
        [make_detail_page(6, 1, "Newer")],
        schemas.DETAIL_PAGES,
    )
    write_listing_pages(lake, {0: [1]})
    for title in ("Newer", "Developer"):
        daily.run_day(lake, history, day())
        assert values(history.read(), "job_title") == [title]
        Path(newer_path).unlink(missing_ok=True)


def test_field_parse_failure_is_recorded_and_offer_still_loads(lake, history, tmp_path):
    malformed_page = make_detail_page(6, 2)
    malformed_page["html"] += LONG_UNCLOSED_LIST_HTML
    write_parquet(
        tmp_path / "details" / "second.parquet", [malformed_page], schemas.DETAIL_PAGES
    )
    write_listing_pages(lake, {0: [1, 2]})
    daily.run_day(lake, history, day())
    assert values(history.read(), "offer_id", "job_title") == [
        ("1", "Developer"),
        ("2", "Developer"),
    ]
    assert values(
        get_parse_failures_zone(lake.enriched).read([day()]),
        "fetch_id",
        "failed_fields",
    ) == [(6, ["responsibilities_list"])]


BACKLOG = {0: [1, 4, 5], 45: [1, 2, 4, 5], 46: [1, 2, 3, 4]}
EXPECTED_BACKFILL_LOADS = [(0, 1), (0, 4), (20, 3), (45, 2), (46, 1), (46, 4)]


@pytest.fixture
def backlog(spark, lake, history):
    """Set up three pending days, one loaded partition between them and one that the backfill will overwrite."""
    history.replace_days(
        create_df(spark, [make_offer(2, 0), make_offer(3, 20)], schemas.CURATED)
    )
    write_listing_pages(lake, BACKLOG)


def test_backfill_skips_offers_it_loaded_on_earlier_days(lake, history, backlog):
    assert len(daily.backfill(lake, history, day(-5), day(50))) == 1
    assert read_loaded_offers(history) == EXPECTED_BACKFILL_LOADS
    assert daily.backfill(lake, history) == []
    daily.backfill(lake, history, resume=False)
    assert read_loaded_offers(history) == EXPECTED_BACKFILL_LOADS


@pytest.mark.parametrize("days_per_step", [1, 31], ids=["day by day", "at once"])
def test_run_log_records_per_day_counts(lake, history, backlog, days_per_step):
    daily.backfill(lake, history, days_per_step=days_per_step)
    assert values(lake.run_log.read(), *schemas.RUN_LOG.names) == [
        (day(0), 1, 0, 3, 3, 3, 0, 3, 2, 2),
        (day(45), 1, 0, 4, 4, 4, 3, 2, 1, 4),
        (day(46), 1, 0, 4, 4, 4, 2, 2, 2, 6),
    ]
    assert values(lake.page_status.read(), "scrap_date", "n_cards") == [
        (day(0), 3),
        (day(45), 4),
        (day(46), 4),
    ]


def test_backfill_resumes_from_failed_step(lake, history, backlog, monkeypatch):
    side_effects = iter([daily.load_days, stop])
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            daily,
            "load_days",
            lambda *args, **kwargs: next(side_effects)(*args, **kwargs),
        )
        daily.backfill(lake, history, days_per_step=1)
    resumed_reports = daily.backfill(lake, history, days_per_step=1)
    assert [list(report.listings) for report in resumed_reports] == [
        [day(45)],
        [day(46)],
    ]
    assert read_loaded_offers(history) == EXPECTED_BACKFILL_LOADS


def test_offers_over_budget_are_deferred_to_next_day(lake, history):
    write_listing_pages(lake, {0: [3, 1, 2], 1: [3, 1, 2]})
    daily.backfill(lake, history, settings=daily.RunSettings(budget=2))
    assert read_loaded_offers(history) == [(0, 1), (0, 3), (1, 2)]


def test_large_backfill_stays_within_worker_memory_limit(
    lake, history, small_workers, tmp_path
):
    # The combined size of these synthetic titles exceeds what a worker may hold in memory at once.
    detail_pages = [make_detail_page(n, n, "x" * 60_000) for n in range(10, 410)]
    write_parquet(
        tmp_path / "details" / "more.parquet", detail_pages, schemas.DETAIL_PAGES
    )
    write_listing_pages(lake, {0: list(range(10, 410))})
    daily.backfill(lake, history)
    assert values(lake.run_log.read(), "n_cards", "n_enriched", "total_rows") == [
        (400, 400, 400)
    ]

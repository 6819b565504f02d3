"""Tests for the collect stage with more text than a worker can hold at once. The padded titles are synthetic."""

from offerlake import schemas
from offerlake.plans.collect import collect_days
from offerlake.sources.zones import listing_page_zone, raw_zone
from tests.support.rows import day, make_listing_page, write_parquet


def test_collects_many_listing_pages_with_limited_worker_memory(
    spark, small_workers, tmp_path
):
    pages = [make_listing_page(n, n, [n]) for n in range(1, 401)]
    padded_pages = [
        page | {"html": page["html"].replace("Job", "x" * 10_000)} for page in pages
    ]
    write_parquet(
        tmp_path / "pages" / "all.parquet", padded_pages, schemas.LISTING_PAGES
    )
    source = listing_page_zone(spark, str(tmp_path / "pages"))
    target = raw_zone(spark, str(tmp_path / "raw"))
    assert collect_days(source, target) == {day(): 400}

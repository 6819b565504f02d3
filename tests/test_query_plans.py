"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re
from datetime import timedelta

import pytest

from offerlake import schemas
from offerlake.operators import intake
from offerlake.operators.curation import curate
from offerlake.queries import extraction, market, normalization, technologies, warehouse
from offerlake.queries import intake as intake_queries
from offerlake.session import session_settings
from offerlake.sources.zones import enriched_zone
from tests.support.compare import values
from tests.support.rows import day, create_df, make_offer


@pytest.fixture
def plan(capsys, spark):
    def get_physical_plan(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))


def test_curating_one_day_reads_one_partition_without_shuffle_or_python_udfs(
    spark, plan, tmp_path
):
    enriched = enriched_zone(spark, str(tmp_path))
    enriched.write(
        create_df(spark, [make_offer(1, 0), make_offer(2, 1)], schemas.ENRICHED)
    )
    curated_df = curate(enriched.read_clustered([day(1)]))
    assert all(str(day(1)) in path for path in curated_df.inputFiles())
    assert not re.search("Exchange|Python|Arrow", plan(curated_df))


def test_lookback_prunes_partitions_and_columns(spark, plan, history):
    history.replace_days(
        create_df(spark, [make_offer(1, -1), make_offer(2, -99)], schemas.CURATED)
    )
    known_ids_plan = plan(
        intake.get_known_offer_ids(intake.filter_recent_history(history.read(), day()))
    )
    assert re.search(rf"PartitionFilters: \[.*{day(-45)}.*{day(-1)}", known_ids_plan)
    assert scanned_columns(known_ids_plan) == {"offer_id"}


def test_new_offers_pushes_down_lookback_filter_to_history_scan(spark, plan, odd_dir):
    days = values(spark.read.parquet(f"{odd_dir}/raw_listings.parquet"), "scrap_date")
    (scan,) = (
        line
        for line in plan(intake_queries.new_offers(spark, odd_dir)).splitlines()
        if "offer_history" in line
    )
    assert re.search(
        rf"PushedFilters: .*scrap_date,{days[0] - timedelta(45)}.*scrap_date,{days[-1] - timedelta(1)}",
        scan,
    )


def test_large_page_tables_are_parsed_once_without_prior_shuffle(
    spark, plan, odd_dir, nothing_is_small
):
    details_plan = plan(extraction.extract_details(spark, odd_dir))
    assert details_plan.count("MapInArrow") == 1
    assert "Exchange" not in details_plan
    _, upstream_plan = plan(extraction.crawl_page_status(spark, odd_dir)).split(
        "MapInArrow"
    )
    assert "Exchange" not in upstream_plan


def test_offers_are_partially_deduplicated_before_shuffle(spark, plan, odd_dir):
    report_plan = plan(market.offers_by_region(spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", report_plan.rpartition("Exchange")[2])
    assert scanned_columns(report_plan) == {
        "offer_id",
        "url",
        "scrap_date",
        "location_region",
    }


def test_large_history_is_not_broadcast(spark, plan, odd_dir, nothing_is_small):
    assert "Broadcast" not in plan(intake_queries.new_offers(spark, odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        normalization.classify_by_rules,
        normalization.skills_from_requirements,
        intake_queries.new_offers,
        intake_queries.run_counts,
        warehouse.open_offers_daily,
        warehouse.month_end_snapshots,
        technologies.technology_pairs,
    ],
)
def test_range_and_substring_matching_avoids_nested_loop_joins(
    spark, plan, odd_dir, query
):
    assert not re.search("NestedLoop|Cartesian", plan(query(spark, odd_dir)))

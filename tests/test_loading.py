"""Tests for jobs that write to the warehouse: load, migrate, repair, upsert, validate and dashboard refresh."""

from datetime import date
from pathlib import Path

import pytest

from offerlake import schemas
from offerlake.plans import migrate
from offerlake.plans.current_offers import upsert_current_offers
from offerlake.plans.dashboard import refresh_dashboard
from offerlake.plans.load import load_days
from offerlake.plans.repair import repair_history
from offerlake.plans.validate import validate_offers
from offerlake.sources.history import HistoryLayoutError, HistoryTable
from offerlake.sources.tables import read_table
from offerlake.sources.zones import curated_zone
from tests.support.compare import assert_same_rows, values
from tests.support.rows import day, create_df, link, make_offer

EXISTING_ROWS = [
    make_offer(1, -1),
    make_offer(1, -1),
    make_offer(None, 0, technologies_required=[None, ""]),
]


@pytest.fixture
def curated(spark, tmp_path):
    return curated_zone(spark, str(tmp_path / "curated"))


@pytest.fixture
def rejected(spark, tmp_path):
    return curated_zone(spark, str(tmp_path / "rejected"))


def create_batches_df(spark, *rows):
    return create_df(spark, rows, schemas.CURATED_BATCHES)


def make_unpartitioned(history, is_managed=False):
    history.create_namespace()
    df = create_df(history.spark, EXISTING_ROWS, schemas.CURATED)
    df.write.saveAsTable(
        history.name, **({} if is_managed else {"path": history.location})
    )
    return df


def test_first_load_creates_table_and_reload_overwrites_partition(
    spark, history, curated, rejected
):
    curated.write(create_batches_df(spark, make_offer(1, 0), make_offer(2, 1)))
    first_report = load_days(curated, history, rejected, [day(0)])
    assert history.is_partitioned_by_day()
    assert (first_report.n_loaded, first_report.table.n_rows) == (1, 1)

    load_days(curated, history, rejected, [day(1)])
    curated.write(create_batches_df(spark, make_offer(3, 1), make_offer(3, 1)))
    reload_report = load_days(curated, history, rejected, [day(1)])
    assert values(history.read(), "offer_id") == ["1", "3", "3"]
    assert reload_report.table.last_modified > first_report.table.last_modified


def test_rejects_rows_not_matching_batch_date(spark, history, curated, rejected):
    history.replace_days(create_batches_df(spark, make_offer(1, 0), make_offer(2, 1)))
    curated.write(
        create_batches_df(
            spark,
            make_offer(3, 0, batch_date=day(1)),
            make_offer(4, 2),
            make_offer(5, 2, scrap_date=None),
        )
    )
    report = load_days(curated, history, rejected)
    assert (report.n_loaded, report.n_rejected) == (1, 2)
    assert values(history.read(), "offer_id") == ["1", "2", "4"]

    curated.write(create_batches_df(spark, make_offer(4, 2), make_offer(5, 2)))
    load_days(curated, history, rejected)
    assert values(rejected.read(), "offer_id") == ["3"]


@pytest.mark.parametrize("is_managed", [False, True], ids=["external", "managed"])
def test_load_into_unpartitioned_table_raises_until_migrated(
    spark, history, curated, rejected, is_managed
):
    original_df = make_unpartitioned(history, is_managed)
    curated.write(create_batches_df(spark, make_offer(2, 1)))
    with pytest.raises(HistoryLayoutError, match="not partitioned"):
        load_days(curated, history, rejected)
    assert_same_rows(history.read(), original_df)

    assert migrate.migrate_history(history)
    assert not migrate.migrate_history(history)
    assert_same_rows(history.read(), original_df)
    assert load_days(curated, history, rejected).table.n_rows == 4
    unpartitioned_df = (
        spark.table(f"{history.name}__unpartitioned")
        if is_managed
        else spark.read.parquet(history.location)
    )
    assert_same_rows(unpartitioned_df, original_df)


def test_migration_aborts_when_copy_differs_from_source(history, monkeypatch):
    original_df = make_unpartitioned(history)
    with monkeypatch.context() as patch, pytest.raises(
        migrate.MigrationError, match="differs"
    ):
        patch.setattr(migrate, "cluster_scan_by_day", lambda df: df.distinct())
        migrate.migrate_history(history)
    assert not history.is_partitioned_by_day()
    assert migrate.migrate_history(history)
    assert_same_rows(history.read(), original_df)


def test_migration_resumes_after_interruption_between_table_renames(spark, history):
    original_df = make_unpartitioned(history)
    migrate.migrate_history(history)
    spark.sql(f"ALTER TABLE {history.name} RENAME TO {history.migration_name}")
    with pytest.raises(HistoryLayoutError, match="interrupted"):
        history.prepare()
    assert migrate.migrate_history(history)
    assert_same_rows(history.read(), original_df)


def test_repair_rewrites_only_partitions_with_placeholders(spark, history, tmp_path):
    placeholder_date = date(2025, 1, 1)
    valid_date = date(2026, 1, 1)
    history.replace_days(
        create_batches_df(spark, make_offer(1, 0, valid_until=valid_date))
    )
    untouched_files = history.read().inputFiles()
    history.replace_days(
        create_batches_df(
            spark,
            make_offer(2, 1, valid_until=placeholder_date, location_city=""),
            make_offer(3, 1),
        )
    )
    assert repair_history(history, str(tmp_path / "repair")) == {day(1): 1}
    assert repair_history(history, str(tmp_path / "repair")) == {}
    assert set(untouched_files) < set(history.read().inputFiles())
    assert values(history.read(), "offer_id", "valid_until", "location_city") == [
        ("1", valid_date, None),
        ("2", None, None),
        ("3", None, None),
    ]


def test_completed_repair_does_not_overwrite_later_load(spark, history, tmp_path):
    history.replace_days(create_batches_df(spark, make_offer(1, location_city="")))
    repair_history(history, str(tmp_path / "repair"))
    history.replace_days(create_batches_df(spark, make_offer(2), make_offer(3)))
    assert repair_history(history, str(tmp_path / "repair")) == {}
    assert values(history.read(), "offer_id") == ["2", "3"]


def test_interrupted_repair_resumes_and_skips_reloaded_partitions(
    spark, history, tmp_path, monkeypatch
):
    def delete_partition_files_and_fail(*_):
        for path in Path(history.location, f"scrap_date={day(0)}").iterdir():
            path.unlink()
        raise ConnectionError

    history.replace_days(
        create_batches_df(
            spark, *(make_offer(n, n, location_city="") for n in range(3))
        )
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HistoryTable, "_insert", delete_partition_files_and_fail)
        repair_history(history, str(tmp_path / "repair"))
    history.replace_days(create_batches_df(spark, make_offer(9, 2)))
    repair_history(history, str(tmp_path / "repair"))
    assert values(history.read(), "offer_id", "location_city") == [
        ("0", None),
        ("1", None),
        ("9", None),
    ]


@pytest.mark.parametrize(
    "order", [(0, 1), (1, 0, 1)], ids=["in order", "reversed and repeated"]
)
def test_upserts_are_idempotent_and_order_independent(spark, tmp_path, order):
    existing_df = create_batches_df(
        spark, *(make_offer(n, job_title="stored") for n in (1, 2, 3))
    )
    pending_batches = [
        create_batches_df(
            spark,
            make_offer(1, -1, job_title="older"),
            make_offer(4, -1, job_title="older"),
        ),
        create_batches_df(
            spark,
            make_offer(2),
            make_offer(4, job_title="newer"),
            make_offer(4, url=link(4, "?s=1")),
        ),
    ]
    for batch_index in order:
        table = upsert_current_offers(
            existing_df, pending_batches[batch_index], str(tmp_path)
        )
    titles = values(table.read(), "offer_id", "job_title")
    assert titles == [("1", "stored"), ("2", None), ("3", "stored"), ("4", "newer")]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    history_df = read_table(spark, odd_dir, "offer_history")
    validation = validate_offers(history_df, str(tmp_path))
    assert_same_rows(
        validation.clean.union(validation.quarantine.drop("failed_checks")), history_df
    )
    assert (
        validation.failures["reversed_salary"]
        == history_df.where("salary_min > salary_max").count()
    )


def test_dashboard_refresh_overwrites_all_tables(spark, tmp_path):
    refresh_dashboard(
        create_batches_df(
            spark, make_offer(9, location_region="gone", technologies_required=["Perl"])
        ),
        str(tmp_path),
    )
    offer_fields = {
        "salary_equiv_monthly": 10_000.0,
        "technologies_required": ["Go", "Go"],
        "location_region": "",
    }
    tables = refresh_dashboard(
        create_batches_df(
            spark,
            make_offer(1, -50, location_region="old"),
            make_offer(1, **offer_fields),
        ),
        str(tmp_path),
    )
    assert tables["summary"].count() == 16
    assert values(tables["salary_distribution"], "bucket_from", "n_offers") == [
        (10_000, 1)
    ]
    assert values(tables["offers_by_region"], "location_region", "n_offers") == [
        (None, 1)
    ]
    assert values(
        tables["technology_demand"], "technology", "n_required", "n_optional"
    ) == [("Go", 1, 0)]

"""Tests for data lake zones, the history table, keyed tables and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc, spark_partition_id, udf

from offerlake import schemas
from offerlake.session import session_settings
from offerlake.sources import zones
from offerlake.sources.days import WriteResult, cluster_scan_by_day
from offerlake.sources.files import overwrite_table
from offerlake.sources.history import HistoryLayoutError, HistoryTable
from offerlake.sources.keyed import KeyedTable
from offerlake.sources.scratch import materialize, shared_folder
from offerlake.sources.tables import conform_schema
from tests.support.compare import assert_same_rows, values
from tests.support.rows import card, day, create_df, link, make_offer, write_parquet

ENTRY_SCHEMA = schemas.schema(
    key=schemas.STRING, rank=schemas.INT, value=schemas.STRING
)


def create_entries_df(spark, *rows):
    return create_df(
        spark, (dict(zip(ENTRY_SCHEMA.names, row)) for row in rows), ENTRY_SCHEMA
    )


def test_zone_overwrites_only_target_partitions(spark, tmp_path):
    raw_zone = zones.raw_zone(spark, str(tmp_path))
    raw_zone.write(create_df(spark, [card(1, 0), card(2, 1), card(3, 2)], schemas.RAW))
    write_result = raw_zone.write(
        create_df(spark, [card(4, 1), card(4, 1)], schemas.RAW), [day(1), day(2)]
    )
    assert write_result == WriteResult(2, frozenset({day(1)}))
    assert values(raw_zone.read(), "scrap_date", "url") == [
        (day(0), link(1)),
        (day(1), link(4)),
        (day(1), link(4)),
    ]
    assert raw_zone.count_rows([day(1), day(2), day(9)]) == {
        day(1): 2,
        day(2): 0,
        day(9): 0,
    }
    assert all(
        path.endswith(".snappy.parquet") for path in raw_zone.read().inputFiles()
    )


def test_clustering_splits_skewed_day_across_tasks_and_colocates_small_days(
    spark, tmp_path
):
    rows = (
        [card(1)] * 6000
        + [card(n, n % 60) for n in range(6000)]
        + [card(2, scrap_date=None)]
    )
    source_df = spark.read.parquet(
        write_parquet(tmp_path / "raw.parquet", rows, schemas.RAW)
    )
    clustered_df = cluster_scan_by_day(source_df, rows_per_task=1000)
    task_day_pairs = values(
        clustered_df.withColumn("task", spark_partition_id()), "task", "scrap_date"
    )
    task_row_counts = Counter(task for task, _ in task_day_pairs)
    assert max(task_row_counts.values()) < 1200
    assert len(set(task_day_pairs)) <= 61 + len(task_row_counts)
    assert_same_rows(clustered_df, source_df)


def test_empty_partition_preserves_schema(spark, tmp_path):
    enriched_zone = zones.enriched_zone(spark, str(tmp_path))
    enriched_zone.write(create_df(spark, [], schemas.ENRICHED), [day()])
    assert enriched_zone.days() == [day()]
    assert spark.read.parquet(str(tmp_path)).schema == schemas.ENRICHED


def test_empty_write_creates_new_partitions_and_truncates_existing_ones(
    spark, tmp_path
):
    raw_zone = zones.raw_zone(spark, str(tmp_path))
    days = list(map(day, range(4)))
    raw_zone.write(create_df(spark, [card(1, 2)], schemas.RAW))
    raw_zone.write(create_df(spark, [], schemas.RAW), days)
    assert raw_zone.days() == days
    assert [
        spark.read.parquet(raw_zone.folder(partition_date)).count()
        for partition_date in days
    ] == [0] * 4


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_history_replaces_partitions_regardless_of_session_overwrite_mode(
    spark, history, mode
):
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        history.replace_days(
            create_df(
                spark,
                [make_offer(1, 0), make_offer(2, 1), make_offer(3, 2)],
                schemas.CURATED,
            )
        )
        history.replace_days(
            create_df(spark, [make_offer(4, 1)], schemas.CURATED),
            [day(1), day(2), day(3)],
        )
    assert values(history.read(), "scrap_date", "offer_id") == [
        (day(0), "1"),
        (day(1), "4"),
    ]


def test_task_retries_during_write_do_not_duplicate_rows(spark, history, tmp_path):
    @udf("boolean")
    def fail_on_first_attempt(row_id):
        if row_id % 1000 == 999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test")
        return True

    df = spark.range(2000, numPartitions=2).where(fail_on_first_attempt("id"))
    df = conform_schema(
        df.selectExpr("id AS url", "date_from_unix_date(id % 3) AS scrap_date"),
        schemas.RAW,
    )
    raw_zone = zones.raw_zone(spark, str(tmp_path / "raw"))
    keyed_table = KeyedTable(spark, str(tmp_path), schemas.RAW, ["url"])
    assert (
        raw_zone.write(df, is_clustered=True).n_rows
        == history.replace_days(df, is_clustered=True).n_rows
        == 2000
    )
    written_dfs = [
        raw_zone.read(),
        history.read(),
        keyed_table.changes.read([keyed_table.merge(df)]),
    ]
    assert [written_df.count() for written_df in written_dfs] == [2000] * 3


def test_open_recovers_partitions_from_previous_session(spark, history):
    history.replace_days(
        create_df(spark, [make_offer(1, 0), make_offer(2, 1)], schemas.CURATED)
    )
    spark.sql(f"DROP TABLE {history.name}")
    reopened = HistoryTable.open(spark, history.name, history.location)
    reopened.replace_days(create_df(spark, [make_offer(3, 1)], schemas.CURATED))
    assert reopened.read().schema == schemas.CURATED
    assert values(reopened.read(), "offer_id") == ["1", "3"]


def test_unpartitioned_files_in_table_location_raise_layout_error(spark, history):
    write_parquet(
        Path(history.location, "old.parquet"), [make_offer(1)], schemas.CURATED
    )
    with pytest.raises(HistoryLayoutError):
        HistoryTable.open(spark, history.name, history.location).prepare()


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="namespace.table"):
        HistoryTable(spark, "jobs.offers; DROP TABLE jobs.other")


def test_keyed_table_keeps_top_ranked_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], [desc("rank")], compact_every=2
    )
    assert table.read().isEmpty()
    table.merge(
        create_entries_df(
            spark, ("a", 1, "first"), ("b", 5, "first"), ("c", 1, "first")
        )
    )
    table.merge(create_entries_df(spark, ("a", 2, None), ("b", 4, "outranked")))
    table.merge(create_entries_df(spark, ("c", 1, "tied"), ("d", 1, "new")))
    assert values(table.read(), "key", "value") == [
        ("a", None),
        ("b", "first"),
        ("c", "tied"),
        ("d", "new"),
    ]
    (superseded_dir,) = table.superseded_folders()
    assert not any(superseded_dir in path for path in table.read().inputFiles())


def test_keyed_table_ignores_uncommitted_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    table.merge(create_entries_df(spark, ("a", 1, "kept")))
    write_parquet(
        Path(table.changes.folder(2), "part.parquet"), [{"key": "b"}], ENTRY_SCHEMA
    )
    assert values(table.read(), "key") == ["a"]
    table.merge(create_entries_df(spark, ("c", 1, "new")))
    assert values(table.read(), "key") == ["a", "c"]


def test_overwrite_table_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    overwrite_table(spark.range(5), str(tmp_path), "numbers")
    assert overwrite_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_after_error(spark):
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "own": "1"}
    ):
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("own", None),
    ) == ("8", None)

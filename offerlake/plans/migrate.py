"""One-time migration from an unpartitioned history table to one partitioned by day."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from offerlake.sources.days import cluster_scan_by_day
from offerlake.sources.files import qualify_path
from offerlake.sources.history import HistoryTable

log = logging.getLogger(__name__)


class MigrationError(RuntimeError):
    """Raised when the migration cannot proceed. The original table is left unchanged."""


def _compute_checksum(rows: DataFrame) -> Row:
    """Return the row count and the sum of row hashes, a checksum that ignores row order but detects duplicates."""
    # xxhash64 skips nulls, so pair each value with a null flag to distinguish which column it belongs to.
    hash_args = ", ".join(
        f"`{name}`, isnull(`{name}`)" for name in sorted(rows.columns)
    )
    return rows.agg(
        count("*"), F.sum(expr(f"xxhash64({hash_args})").cast("decimal(38, 0)"))
    ).first()


def migrate_history(history: HistoryTable, location: str | None = None) -> bool:
    """Migrate ``history`` to a partitioned table with the same name. Return False if it is already partitioned.

    The data is copied to a staging table at ``location`` (default: next to the old files), which replaces the
    original only after checksum validation. No files are deleted. An external table is dropped from the catalog;
    dropping a managed table would delete its files, so it is renamed to ``<name>__unpartitioned`` for its owner
    to drop. If the job is interrupted at any step, rerunning it completes the migration.
    """
    spark, name = history.spark, history.name
    if history.exists():
        if history.is_partitioned_by_day():
            return False
        metadata = history.describe()
        source_df = history.read()
        # An explicit location makes renaming the staging table a metadata-only operation, so no files are moved.
        location = qualify_path(
            spark, location or f"{metadata['location'].rstrip('/')}_by_day"
        )
        staging_table = HistoryTable(spark, history.migration_name, location)
        staging_table.prepare(source_df.schema)
        staging_table.replace_days(
            cluster_scan_by_day(source_df), staging_table.days(), is_clustered=True
        )
        expected = _compute_checksum(source_df)
        actual = _compute_checksum(staging_table.read())
        if expected != actual:
            raise MigrationError(
                f"The copy of {name} differs from it: {tuple(actual)} for {tuple(expected)}"
            )
        is_managed = metadata["type"] == "MANAGED"
        spark.sql(
            f"ALTER TABLE {name} RENAME TO {name}__unpartitioned"
            if is_managed
            else f"DROP TABLE {name}"
        )
    elif not spark.catalog.tableExists(history.migration_name):
        raise MigrationError(f"There is no table {name} to migrate")
    spark.sql(f"ALTER TABLE {history.migration_name} RENAME TO {name}")
    log.info("%s is now partitioned by scrap_date", name)
    return True

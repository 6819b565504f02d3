"""Merge-on-read tables on plain Parquet, with one row per key and support for upserts.

Committed data is immutable. Each merge appends a small versioned directory and reads deduplicate by key,
so the cost of a merge depends on its batch size and an interrupted write loses no data.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from offerlake import schemas
from offerlake.operators.ranking import first_per_key
from offerlake.sources.files import glob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedTable:
    """A table with one Parquet directory per version. A version is committed once it has a ``_SUCCESS`` marker."""

    spark: SparkSession
    path: str
    schema: StructType

    def folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def numbers(self, after: int = 0) -> list[int]:
        """Return the committed versions greater than ``after``, in ascending order."""
        versions = (
            int(marker.split("/")[-2])
            for marker in glob(self.spark, f"{self.path}/[0-9]*/_SUCCESS")
        )
        return [version for version in versions if version > after]

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(self.numbers(), default=0)

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the given versions. Version 0 is the initial empty table."""
        return self.spark.read.schema(self.schema).parquet(
            *(self.folder(v) for v in versions if v)
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Write a version, overwriting any partial output from an interrupted attempt."""
        writer = df.select(*self.schema.names).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self.folder(version), "overwrite")


class KeyedTable:
    """A single-writer table that keeps the first row per key according to ``order_by``.

    Ties go to the most recently merged row, so repeating a merge is idempotent.
    Every ``compact_every`` merges, the current rows are compacted into a snapshot that later reads start from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[Column | str] = (),
        compact_every: int = 24,
    ) -> None:
        versioned_schema = schemas.schema(schema, _version=schemas.LONG)
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order_by)
        self.compact_every = compact_every
        self.changes = VersionedTable(spark, f"{path}/changes", versioned_schema)
        self.snapshots = VersionedTable(spark, f"{path}/snapshots", versioned_schema)

    def version(self) -> int:
        """Return the current version, which is the number of committed merges."""
        return self.changes.latest()

    def merge(self, df: DataFrame) -> int:
        """Upsert ``df``, which must have at most one row per key, and return the new version."""
        version = self.version() + 1
        self.changes.write(
            df.withColumn("_version", lit(version).cast("long")), version
        )
        if version - self.snapshots.latest() >= self.compact_every:
            self.snapshots.write(
                self.read().withColumn("_version", lit(version).cast("long")), version
            )
            log.info(
                "No longer read, and free to expire: %s",
                ", ".join(self.superseded_folders()),
            )
        return version

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in ``keys_df``."""
        snapshot_version = self.snapshots.latest()
        df = self.changes.read(self.changes.numbers(after=snapshot_version))
        if snapshot_version:
            df = df.unionByName(self.snapshots.read([snapshot_version]))
        if keys_df is not None:
            df = df.join(keys_df, self.keys, "left_semi")
        return first_per_key(df, self.keys, [*self.order, desc("_version")]).select(
            *self.schema.names
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by the latest snapshot, which a retention policy may delete."""
        snapshot_version = self.snapshots.latest()
        tables = (self.changes, self.snapshots)
        return [
            table.folder(version)
            for table in tables
            for version in table.numbers()
            if version < snapshot_version
        ]

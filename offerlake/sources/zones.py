"""Data lake zones: Parquet datasets partitioned by day."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerlake import schemas
from offerlake.session import run_concurrently, session_settings
from offerlake.sources.days import (
    WriteResult,
    rebalance_by_day,
    cluster_scan_by_day,
    is_in_days,
    write_with_metrics,
    count_rows_per_day,
)
from offerlake.sources.files import batched_listing_conf, copy_folder, glob
from offerlake.sources.tables import create_empty_df


class MissingDayError(LookupError):
    """Raised when a requested day is missing from a job's input. Continuing would write an empty partition."""


@dataclass(frozen=True)
class Zone:
    """A dataset partitioned as ``<path>/<day_column>=YYYY-MM-DD/``.

    An unpartitioned Parquet table that contains the day column can also be read as a zone.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "scrap_date"

    def folder(self, day: date | str) -> str:
        return f"{self.path}/{self.day_column}={day}"

    def folder_days(self) -> list[date]:
        """Return the dates of all partition directories, including those with no rows."""
        return [
            date.fromisoformat(path[-10:])
            for path in glob(self.spark, self.folder("????-??-??"))
        ]

    def days(self) -> list[date]:
        """Return all days in the zone, in ascending order."""
        return self.folder_days() or list(
            count_rows_per_day(self.read(), self.day_column)
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or all days by default. Files in other partitions are not listed."""
        reader = self.spark.read.schema(self.schema)
        with session_settings(self.spark, batched_listing_conf(self.spark)):
            if days is None:
                df = reader.parquet(self.path)
            elif existing_days := self.folder_days():
                partition_paths = [
                    self.folder(day) for day in existing_days if day in days
                ]
                df = reader.option("basePath", self.path).parquet(*partition_paths)
            else:
                df = reader.parquet(self.path).where(is_in_days(self.day_column, days))
        return self._in_order(df)

    def read_clustered(self, days: Collection[date] | None = None) -> DataFrame:
        """Read rows clustered by day. No shuffle is needed if the zone is already partitioned."""
        df = self.read(days)
        return df if self.folder_days() else cluster_scan_by_day(df, self.day_column)

    def count_rows(self, days: Collection[date]) -> dict[date, int]:
        """Return the row count for each of ``days``."""
        return dict.fromkeys(days, 0) | count_rows_per_day(
            self.read(days), self.day_column
        )

    def write(
        self, df: DataFrame, days: Collection[date] = (), is_clustered: bool = False
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and write the rest of ``days`` as empty. Others are untouched.

        Rows are repartitioned by day first, unless ``is_clustered`` indicates that they already are.
        """
        df = self._in_order(df)
        clustered_df = df if is_clustered else rebalance_by_day(df, self.day_column)
        result = write_with_metrics(
            clustered_df, self.day_column, self._replace_folders
        )
        if empty_days := sorted(set(days) - result.days):
            self._store_empty(empty_days)
        return result

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _replace_folders(self, df: DataFrame) -> None:
        writer = df.write.options(
            partitionOverwriteMode="dynamic", compression="snappy"
        )
        writer.partitionBy(self.day_column).parquet(self.path, "overwrite")

    def _store_empty(self, days: list[date]) -> None:
        """Write empty partitions. Spark writes the first and any existing ones; the rest are copied from the first."""

        def write_empty_partition(day: date) -> None:
            create_empty_df(self.spark, self.schema).drop(
                self.day_column
            ).write.parquet(self.folder(day), "overwrite")

        def write_or_copy(day: date) -> None:
            if day in existing_days:
                write_empty_partition(day)
            else:
                copy_folder(self.spark, self.folder(days[0]), self.folder(day))

        existing_days = set(self.folder_days())
        write_empty_partition(days[0])
        run_concurrently(self.spark, write_or_copy, days[1:])


def listing_page_zone(spark: SparkSession, path: str) -> Zone:
    """Return the zone of fetched search result pages."""
    return Zone(spark, path, schemas.LISTING_PAGES)


def page_status_zone(spark: SparkSession, path: str) -> Zone:
    """Return the zone where the collector records the status of each result page."""
    return Zone(spark, path, schemas.PAGE_STATUS)


def raw_zone(spark: SparkSession, path: str) -> Zone:
    """Return the zone of raw listings extracted from result cards."""
    return Zone(spark, path, schemas.RAW)


def enriched_zone(spark: SparkSession, path: str) -> Zone:
    """Return the zone of new offers enriched with text from their detail pages."""
    return Zone(spark, path, schemas.ENRICHED)


def curated_zone(spark: SparkSession, path: str) -> Zone:
    """Return the zone of typed offers. Files retain ``scrap_date``, which the loader checks against ``batch_date``."""
    return Zone(spark, path, schemas.CURATED_BATCHES, "batch_date")

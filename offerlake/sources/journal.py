"""Journal of the rows a stream has received, stored so that whole days can be read back."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc
from pyspark.sql.types import StructType

from offerlake.sources.days import is_in_days, write_with_metrics
from offerlake.sources.files import glob


@dataclass(frozen=True)
class Journal:
    """A Parquet dataset partitioned by ``scrap_date`` month and micro-batch ID.

    Writes are idempotent: a replayed batch overwrites only its own partitions. Partitioning by month limits the
    files per batch. Within a month, Parquet statistics let reads skip batches with none of the requested days.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def file(self, df: DataFrame, batch_id: int) -> frozenset[date]:
        """Write a micro-batch and return the days it contains."""

        def write_batch(batch_df: DataFrame) -> None:
            writer = batch_df.write.option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("month", "batch")
            writer.parquet(self.path, "overwrite")

        partition_columns = {
            "month": trunc("scrap_date", "month"),
            "batch": lit(batch_id),
        }
        return write_with_metrics(
            df.select(*self.schema.names).withColumns(partition_columns),
            "scrap_date",
            write_batch,
        ).days

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days`` across all batches."""
        months = {day.replace(day=1).isoformat() for day in days}
        month_paths = [
            path
            for path in glob(self.spark, f"{self.path}/month=*")
            if path[-10:] in months
        ]
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*month_paths).where(is_in_days("scrap_date", days))

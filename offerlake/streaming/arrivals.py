"""A streaming source for directories of incoming Parquet files, and helpers for running queries on it."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from offerlake.session import CODEGEN_SETTINGS, session_settings
from offerlake.sources.scratch import scratch_folder

# For state that grows with the number of offers: keep it off-heap in RocksDB and checkpoint only the changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Target rows per file when splitting a table for replay. Each extra file adds a task to the micro-batch.
_ROWS_PER_FILE = 5_000


@dataclass(frozen=True)
class Arrivals:
    """A landing directory whose files are read ``files_per_batch`` at a time, or all at once by default.

    The query stops after processing all available files, unless ``poll_seconds`` sets a trigger interval.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def stream(self, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame that reads incoming files with ``schema``."""
        # By default the source ignores files over a week older than its newest, which would skip files copied in late.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def run(
        self,
        writer: DataStreamWriter,
        checkpoint_dir: str,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Run the streaming query until it terminates, resuming from ``checkpoint_dir``.

        ``settings`` apply only to this query, which copies the session's settings when it starts.
        """
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        with session_settings(self.spark, {**CODEGEN_SETTINGS, **(settings or {})}):
            query = (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        checkpoint_dir: str,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Run the query in update mode, calling ``process_batch`` with each micro-batch and its ID."""
        self.run(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            checkpoint_dir,
            settings,
        )


def replay_table(
    spark: SparkSession, path: str, schema: StructType, n_batches: int = 3
) -> Arrivals:
    """Return a source that replays a table in about ``n_batches`` micro-batches, to rebuild a streaming job's output.

    A table with enough files is streamed in place. Otherwise, the columns in ``schema`` are first rewritten
    to scratch storage as smaller files, up to one per core per batch.
    """
    df = spark.read.schema(schema).parquet(path)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        rows_per_batch = math.ceil(df.count() / n_batches)
        files_per_batch = min(
            rows_per_batch // _ROWS_PER_FILE + 1, spark.sparkContext.defaultParallelism
        )
        path = scratch_folder(spark, "arrivals")
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(path)
        n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return Arrivals(spark, path, math.ceil(n_files / n_batches))

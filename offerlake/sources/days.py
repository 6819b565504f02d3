"""Helpers for filtering, repartitioning and writing DataFrames by day."""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from offerlake import schemas
from offerlake.session import CODEGEN_SETTINGS, session_settings
from offerlake.sources.tables import create_small_df

ROWS_PER_TASK = 250_000

_WRITE_SETTINGS = {
    **CODEGEN_SETTINGS,
    # Adaptive query execution is required to split a large day across tasks.
    "spark.sql.adaptive.enabled": "true",
    # Opening a file per day dominates the cost of a small write, so limit coalescing to keep all cores in use.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the distinct days they cover."""

    n_rows: int
    days: frozenset[date]


def is_in_days(column: str, days: Collection[date]) -> Column:
    """Build a predicate that matches a date column against ``days`` and can be pushed down to the scan."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"`{column}` IN ({literals})" if days else "false")


def count_rows_per_day(
    df: DataFrame, day_column: str = "scrap_date"
) -> dict[date, int]:
    """Return the row count of each non-empty day, in date order."""
    return dict(sorted(df.groupBy(day_column).count().dropna().collect()))


def rebalance_by_day(df: DataFrame, day_column: str = "scrap_date") -> DataFrame:
    """Repartition by day so that each task does not write a file for every day.

    Partitions are sized in bytes: large days are split across tasks and small ones are coalesced.
    """
    return df.hint("rebalance", day_column)


def cluster_scan_by_day(
    scan_df: DataFrame,
    day_column: str = "scrap_date",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition a direct Parquet scan by day, with roughly the same number of rows per task.

    Unlike ``rebalance_by_day``, this ignores byte size, since duplicate rows may compress to almost nothing.
    Each day gets a contiguous range of offsets sized by its row count, and each row is assigned an offset
    in that range by hashing its file path and row index.
    """
    spark = scan_df.sparkSession
    counts = count_rows_per_day(scan_df, day_column)
    n_rows = sum(counts.values())
    if n_rows == 0:
        return scan_df
    n_tasks = max(
        math.ceil(n_rows / rows_per_task),
        min(len(counts), spark.sparkContext.defaultParallelism),
    )
    ranges_schema = schemas.schema(
        **{day_column: schemas.DATE}, _length=schemas.LONG, _start=schemas.LONG
    )
    ranges_df = create_small_df(
        spark,
        zip(counts, counts.values(), accumulate(counts.values(), initial=0)),
        ranges_schema,
    )

    hashed_df = scan_df.withColumn(
        "_draw", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    offset = coalesce(col("_start") + pmod("_draw", "_length"), lit(0))
    # Safe to broadcast: there is only one row per calendar day.
    joined_df = hashed_df.join(broadcast(ranges_df), day_column, "left")
    return joined_df.repartitionById(
        n_tasks, (offset / n_rows * n_tasks).cast("int")
    ).select(*scan_df.columns)


def write_with_metrics(
    df: DataFrame, day_column: str, write_fn: Callable[[DataFrame], object]
) -> WriteResult:
    """Call ``write_fn`` on ``df``, collecting the row count and distinct days in the same pass."""
    observation = Observation()
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        write_fn(
            df.observe(
                observation,
                count("*").alias("n_rows"),
                collect_set(day_column).alias("days"),
            )
        )
    metrics = observation.get
    return WriteResult(metrics["n_rows"], frozenset(metrics["days"]))

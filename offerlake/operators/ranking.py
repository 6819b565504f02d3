"""Skew-resistant deduplication, ranking and running totals that avoid sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from offerlake.operators.skew import salt
from offerlake.sources.scratch import materialize

_WHOLE_PARTITION = (Window.unboundedPreceding, Window.unboundedFollowing)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark plans this as a window group limit before and after the shuffle, so each map task emits at most
    one row per key, regardless of the number of duplicates. Unlike an aggregate over a struct, it allows
    column pruning in the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    n_salts: int = 128,
) -> DataFrame:
    """Return the top ``limit`` rows per key, with their 1-based rank (``place``) and the key's row count (``n_rows``).

    Each key is first split into ``n_salts`` salt buckets that each keep their own top rows, so the final
    ranking processes at most ``n_salts * limit`` rows per key.
    """
    salt_window = Window.partitionBy(*keys, "_salt").orderBy(*order_by)
    bucket_cols = {
        "_at": F.row_number().over(salt_window),
        "_part_size": count("*").over(salt_window.rowsBetween(*_WHOLE_PARTITION)),
    }
    candidates_df = (
        df.withColumn("_salt", salt(order_by, n_salts))
        .withColumns(bucket_cols)
        .where(col("_at") <= limit)
    )

    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    n_rows = F.sum(when(col("_at") == 1, col("_part_size"))).over(
        key_window.rowsBetween(*_WHOLE_PARTITION)
    )
    ranked_df = candidates_df.withColumns(
        {"place": F.row_number().over(key_window), "n_rows": n_rows}
    )
    return ranked_df.where(col("place") <= limit).drop("_salt", "_at", "_part_size")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``weight_before``, the running total per key excluding the current row, and the key's ``total_weight``.

    Rows are evenly range-partitioned so that a large key spans many tasks, and each partition's running total is
    offset by the sum of the preceding partitions. ``order_by`` must define a total order, and ``keys`` must not be
    null; wrap nullable columns in a struct.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both consumers and task retries.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_range",
            (F.sum("_weight").over(key_window) - col("_weight")).alias("_offset"),
            F.sum("_weight")
            .over(key_window.rowsBetween(*_WHOLE_PARTITION))
            .alias("total_weight"),
        )
    )
    local_prefix_sum = (
        F.sum(weight).over(Window.partitionBy(*keys, "_range").orderBy(*order_by))
        - weight
    )
    result_df = partitioned_df.join(offsets_df, [*keys, "_range"]).withColumn(
        "weight_before", col("_offset") + local_prefix_sum
    )
    return result_df.drop("_range", "_offset")

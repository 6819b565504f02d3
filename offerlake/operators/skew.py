"""Utilities for handling data skew caused by hot keys or by input concentrated in a few files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from offerlake.sources.files import estimate_input_bytes, is_plain_scan
from offerlake.sources.scratch import materialize_with_metrics
from offerlake.sources.tables import unique_column_name

# Session config keys for two limits, in bytes: the maximum measured in-memory size of a broadcast table, and
# the maximum size of input files that are repartitioned to increase parallelism.
MAX_BROADCAST_BYTES_KEY = "spark.offerlake.maxBroadcastBytes"
MAX_SPREAD_BYTES_KEY = "spark.offerlake.maxSpreadBytes"

_DEFAULT_LIMITS = {MAX_BROADCAST_BYTES_KEY: 32 << 20, MAX_SPREAD_BYTES_KEY: 256 << 20}
_MIN_SALTS = 64
_MAX_HOT_KEYS = 10_000
_BLOOM_WORDS = 1 << 19

# Memory overhead of a field slot and an array header in Spark's row format, and of a hash table entry.
_SLOT_BYTES = 8
_HEADER_BYTES = 16
_ENTRY_BYTES = 32


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's size limit for ``config_key``, or its default if unset."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def salt(columns: Sequence[Column | str], n_salts: int) -> Column:
    """Hash ``columns`` to a salt in ``[0, n_salts)`` that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_salts))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the uncompressed size of a value in bytes."""
    match data_type:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case StructType():
            data_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                lit(_SLOT_BYTES),
            )
        case ArrayType():
            header_bytes = lit(_HEADER_BYTES).cast("long")
            data_bytes = aggregate(
                value,
                header_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            )
        case MapType() | UserDefinedType() | VariantType():
            data_bytes = _SLOT_BYTES * octet_length(value.cast("string")).cast("long")
        case _:
            data_bytes = lit(0)
    return _SLOT_BYTES + coalesce(data_bytes, lit(0)).cast("long")


def _estimate_table_bytes(df: DataFrame) -> Column:
    return coalesce(
        F.sum(_ENTRY_BYTES + _estimate_value_bytes(struct("*"), df.schema)), lit(0)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, based on its row count and uncompressed size."""
    return df.agg(_estimate_table_bytes(df)).collect()[0][0] <= get_size_limit(
        df.sparkSession, MAX_BROADCAST_BYTES_KEY
    )


def prepare_for_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``df``, materialized if it is expensive to recompute, and whether it fits the broadcast limit."""
    if is_plain_scan(df):
        return df, fits_broadcast(df)
    materialized_df, metrics = materialize_with_metrics(
        df, n_bytes=_estimate_table_bytes(df)
    )
    return materialized_df, metrics["n_bytes"] <= get_size_limit(
        df.sparkSession, MAX_BROADCAST_BYTES_KEY
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size of ``df`` allows it, and a sort-merge join otherwise.

    Intended for joins without hot keys.
    """
    df, can_broadcast = prepare_for_broadcast(df)
    return df.hint("broadcast" if can_broadcast else "merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if its measured size allows it. Otherwise keys are salted with a hash of
    ``spread_by``, and lookup rows are replicated only for the salts that occur, to avoid inflating rare keys.

    Adaptive query execution is not sufficient: it only splits skewed joins that read both sides directly from a shuffle.
    """
    lookup_df, can_broadcast = prepare_for_broadcast(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), list(keys), how)
    n_salts = max(
        _MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salt_col = unique_column_name("salt", df, lookup_df)
    salted_df = df.withColumn(salt_col, salt(spread_by, n_salts))
    # Without the hint, the planner would estimate the table's size from its compressed files and might broadcast it.
    replicated_df = (
        salted_df.select(*keys, salt_col)
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def _bloom_entry(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in a blocked Bloom filter and a mask of the three bits it sets in that word."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return salt(keys, _BLOOM_WORDS), expr(mask_sql)


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], flag_col: str, max_hot_keys: int = _MAX_HOT_KEYS
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if another row has the same non-null ``keys``.

    Keys are counted separately, so the wide rows are never materialized, nor shuffled if the duplicate keys can be
    broadcast. Otherwise the ``max_hot_keys`` most frequent keys are broadcast along with a fixed-size Bloom filter,
    and only the rows that neither resolves go through a shuffle join. This avoids skew even for exact duplicates,
    which salting cannot distribute.
    """
    keys, has_key = list(keys), expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    counts_df = df.where(has_key).groupBy(*keys).agg(count("*").alias(flag_col))
    counts_df, can_broadcast = prepare_for_broadcast(counts_df.where(col(flag_col) > 1))
    if can_broadcast:
        return df.join(broadcast(counts_df), keys, "left").withColumn(
            flag_col, isnotnull(flag_col)
        )

    word_index, key_mask = _bloom_entry(keys)
    word_col = unique_column_name("word_no", df)
    mask_col = unique_column_name("mask", df)
    bloom_df = counts_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(key_mask).alias(mask_col)
    )
    hot_keys_df = counts_df.orderBy(desc(flag_col), *keys).limit(max_hot_keys)
    probed_df = df.join(broadcast(hot_keys_df), keys, "left").join(
        broadcast(bloom_df), word_index == col(word_col), "left"
    )
    needs_join = (
        has_key
        & isnull(flag_col)
        & col(mask_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    )
    joined_df = (
        probed_df.where(needs_join)
        .drop(flag_col)
        .join(counts_df.hint("merge"), keys, "left")
    )
    return (
        probed_df.where(~needs_join)
        .unionByName(joined_df)
        .withColumn(flag_col, isnotnull(flag_col))
        .drop(word_col, mask_col)
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input, which may have too few row groups to use all cores, before expensive per-row work.

    Pages compress so well that a few megabytes can take a minute to parse. Larger inputs are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_input_bytes(df) > get_size_limit(
        df.sparkSession, MAX_SPREAD_BYTES_KEY
    ):
        return df
    return df.repartition(n_cores)

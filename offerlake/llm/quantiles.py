"""A mergeable quantile sketch represented as a Spark DataFrame.

As in DDSketch (Masson, Rim and Lee, VLDB 2019), values are counted in bins whose width grows with the value.
Sketches merge by summing counts per bin, so large groups are merged in parallel and the result is independent of
merge order. Spark's built-in ``percentile_approx`` has neither property.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    expr,
    floor,
    log2,
    rint,
    sort_array,
    struct,
    when,
)

# 2**7 bins per power of two keep the relative error of every quantile within 0.4%.
PRECISION_BITS = 7


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Bin a non-negative ``value`` into rows of ``keys``, ``bin`` and ``count``. Nulls keep their group but count 0."""
    bin_width = F.pow(2, floor(log2(value)) - PRECISION_BITS)
    nearest_bin = when(value == 0, 0.0).otherwise(rint(value / bin_width) * bin_width)
    return df.groupBy(*keys, nearest_bin.alias("bin")).agg(count(value).alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Merge sketches by ``keys`` and return ``n_values`` and the ``quantiles`` at ``probabilities`` (each > 0)."""
    bins = sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))
    merged = bins.groupBy(*keys).agg(
        F.sum("count").alias("n_values"),
        sort_array(collect_list(struct("bin", "count"))).alias("bins"),
    )

    def find_quantile_bin(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            updated = struct(
                entry["bin"].alias("bin"),
                (acc["count"] + entry["count"]).alias("count"),
            )
            return when(
                acc["count"] < probability * col("n_values"), updated
            ).otherwise(acc)

        return aggregate(
            "bins", expr("named_struct('bin', double(null), 'count', 0L)"), accumulate
        )["bin"]

    return merged.select(
        *keys,
        "n_values",
        array(*map(find_quantile_bin, probabilities)).alias("quantiles")
    )

"""Analytics on the candidate requirements listed in job offers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    spark_partition_id,
    transform,
    trim,
)

from offerlake.functions.measures import total
from offerlake.functions.text import distinct_entries

_MERGE_FAN_IN = 64


def approx_common_requirements(
    offers: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return requirements that account for at least ``min_share`` of all lines, with approximate counts.

    Requirements below ``min_share / 2`` are never reported, and the count error is under ``min_share / 4`` of
    all lines. Counting uses fixed-size frequent-item sketches to avoid shuffling the long tail of unique lines.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(12 / min_share)
    normalized = transform("requirements_mandatory", lambda line: trim(lower(line)))
    lines = offers.select(explode(distinct_entries(normalized)).alias("line"))
    # Merge the sketches in two stages so that no single task receives all of them.
    partial_sketches = lines.groupBy(spark_partition_id() % _MERGE_FAN_IN).agg(
        count("*").alias("n_lines"),
        expr(f"approx_top_k_accumulate(line, {max_items_tracked}) AS sketch"),
    )
    # Spark fails when combining zero sketches. Grouping by a constant key skips the merge on empty input.
    merged = partial_sketches.groupBy(lit(True)).agg(
        total("n_lines"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
        ),
    )
    frequent = merged.select("n_lines", inline("top")).where(
        col("count") >= col("n_lines") * 0.75 * min_share
    )
    return frequent.selectExpr("item AS requirement", "count AS approx_offers")

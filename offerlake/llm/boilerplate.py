"""Line-level deduplication: remove boilerplate shared by many sites, such as cookie notices and licences.

The threshold applies to distinct sites, so a line repeated by a single site is kept. Tasks aggregate each line's
sites into a HyperLogLog sketch and Spark merges the sketches, so frequent lines do not become hot keys. Exact
counts are computed only for lines whose estimate is too close to the threshold. Everything runs in the JVM.
"""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from offerlake.operators.skew import broadcast_if_small, lookup_join
from offerlake.sources.scratch import materialize
from offerlake.sources.tables import unique_column_name

MIN_SITES = 10
SKETCH_BITS = 10

_TRIM_CHARS = " \t\v\f\r"
_MARGIN_STANDARD_ERRORS = 6


def _row_key() -> Column:
    """Build a composite key that distinguishes documents even when IDs are null or duplicated."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))


def hash_lines(docs_df: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``doc``, ``site_hash``, ``line_no`` and ``line_hash`` for each non-blank line, trimmed before hashing."""
    site_hash = when(col(site_col).isNotNull(), xxhash64(site_col))
    keyed_df = docs_df.select(
        _row_key().alias("doc"), site_hash.alias("site_hash"), "text"
    )
    lines_df = keyed_df.select(
        "doc",
        "site_hash",
        posexplode_outer(split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = btrim("line", lit(_TRIM_CHARS))
    return lines_df.where(trimmed != "").select(
        "doc", "site_hash", "line_no", xxhash64(trimmed).alias("line_hash")
    )


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and ``is_exact`` for lines that occur on at least ``min_sites`` sites.

    ``lines_df`` should be the materialized output of ``hash_lines``.
    """
    error_margin = ceil(
        _MARGIN_STANDARD_ERRORS * min_sites * 1.04 / sqrt(2**sketch_bits)
    )
    n_sites = col("n_sites")
    sketches_df = lines_df.groupBy("line_hash").agg(
        hll_sketch_agg("site_hash", sketch_bits).alias("sites")
    )
    estimates_df = sketches_df.select(
        "line_hash", hll_sketch_estimate("sites").alias("n_sites")
    )
    estimates_df = materialize(estimates_df.where(n_sites >= min_sites - error_margin))
    is_confident = n_sites >= min_sites + error_margin

    borderline_df = lookup_join(
        lines_df,
        estimates_df.where(~is_confident),
        ["line_hash"],
        spread_by=["doc"],
        how="left_semi",
    )
    counts_df = borderline_df.groupBy("line_hash").agg(
        count_distinct("site_hash").alias("n_sites")
    )
    exact_df = counts_df.where(n_sites >= min_sites).withColumn("is_exact", lit(True))
    return (
        estimates_df.where(is_confident)
        .withColumn("is_exact", lit(False))
        .union(exact_df)
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers`` from the ``text`` column."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda line_no: get(lines, line_no)), "\n"
        )

    # Bind the split to a lambda variable. As a column, the optimizer could inline it and re-evaluate it per line.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]


def remove_boilerplate(
    docs_df: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites, as identified by ``site_col``.

    Lines are newline-delimited and trimmed before comparison. Blank lines are kept. Null sites are not counted,
    but their documents are still cleaned. With ``keep_first``, each line is kept in the lowest-ID document that
    contains it (nulls first), so that an article published on many sites is not removed entirely.

    Returns every row of ``docs_df`` with the cleaned ``text`` and with ``n_lines_removed`` added or overwritten.
    Null text stays null, text with all lines removed becomes empty, and duplicate rows get identical results.
    """
    lines_df = materialize(hash_lines(docs_df, site_col))
    boilerplate_df = find_boilerplate_lines(lines_df, min_sites, sketch_bits).select(
        "line_hash"
    )
    matches_df = lookup_join(
        lines_df, boilerplate_df, ["line_hash"], spread_by=["doc"], how="left_semi"
    )
    if keep_first:
        first_docs_df = matches_df.groupBy("line_hash").agg(F.min("doc").alias("first"))
        matches_df = lookup_join(
            lines_df, first_docs_df, ["line_hash"], spread_by=["doc"], how="inner"
        ).where("doc != first")

    join_key = unique_column_name("doc", docs_df)
    line_numbers_col = unique_column_name("cuts", docs_df)
    removals_df = matches_df.groupBy(col("doc").alias(join_key)).agg(
        collect_set("line_no").alias(line_numbers_col)
    )
    joined_df = docs_df.withColumn(join_key, _row_key()).join(
        broadcast_if_small(removals_df), join_key, "left"
    )
    has_removals = col(line_numbers_col).isNotNull()
    output_columns = {
        "text": when(has_removals, _remove_lines(col(line_numbers_col))).otherwise(
            col("text")
        ),
        "n_lines_removed": when(has_removals, size(line_numbers_col))
        .otherwise(0)
        .cast("long"),
    }
    return joined_df.withColumns(output_columns).drop(join_key, line_numbers_col)

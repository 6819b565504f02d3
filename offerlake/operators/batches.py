"""Validate and union curated batches, and diff them against the history table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, expr, isnull, struct, when
from pyspark.sql.types import StructType

from offerlake import schemas
from offerlake.sources.tables import conform_schema


def union_batches(
    *batches: DataFrame, schema: StructType = schemas.CURATED_BATCHES
) -> DataFrame:
    """Union batches after conforming them to ``schema`` to handle schema drift. Duplicates are kept."""
    return reduce(DataFrame.union, (conform_schema(batch, schema) for batch in batches))


def is_accepted() -> Column:
    """Return whether ``scrap_date`` matches ``batch_date``. A mismatch would overwrite a partition not being loaded."""
    return col("scrap_date").eqNullSafe(col("batch_date"))


def compute_reload_diff(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``(scrap_date, url)`` rows that loading ``batches`` would add, remove or change.

    Only columns present on both sides are compared; ``changed_columns`` lists those that differ.
    """
    join_keys = ["scrap_date", "url"]
    compare_cols = sorted(
        set(batches.columns).intersection(history.columns).difference(join_keys)
    )
    accepted = batches.where(is_accepted())
    # The broadcast has one row per date. If the history is partitioned, the join prunes the other date partitions.
    affected_history = history.join(
        broadcast(accepted.select("scrap_date").distinct()), "scrap_date", "left_semi"
    )
    new_rows = accepted.select(
        *join_keys, struct(*compare_cols).alias("new")
    ).distinct()
    old_rows = affected_history.select(
        *join_keys, struct(*compare_cols).alias("old")
    ).distinct()

    diff_exprs = (
        expr(f"if(new.`{name}` <=> old.`{name}`, null, '{name}')")
        for name in compare_cols
    )
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        new_rows.join(old_rows, join_keys, "full")
        .where("NOT (new <=> old)")
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *diff_exprs)).alias(
                "changed_columns"
            ),
        )
    )

"""Dashboard counts updated incrementally from a stream of curated rows.

A streaming aggregation keeps each offer's latest row per micro-batch in Spark's state store. Each micro-batch looks up
only its own offers and applies the changed ones to the totals as deltas, so its cost does not grow with the number of
stored offers.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    concat_ws,
    current_timestamp,
    format_string,
    from_json,
    instr,
    struct,
    substr,
    to_json,
    unix_date,
    unix_micros,
)

from offerlake import schemas
from offerlake.analytics.market import with_known_region
from offerlake.functions.measures import pay_summary, total
from offerlake.sources.keyed import VersionedTable
from offerlake.streaming.arrivals import LARGE_STATE_CONF, Arrivals

_GROUP_COLUMNS = ("location_region", "work_mode")
DASHBOARD_INPUT_SCHEMA = schemas.select_fields(
    schemas.CURATED,
    "offer_id",
    "scrap_date",
    "url",
    *_GROUP_COLUMNS,
    "salary_equiv_monthly",
)

_CONTRIBUTION_SCHEMA = schemas.schema(
    location_region=schemas.STRING, work_mode=schemas.STRING, salary=schemas.DOUBLE
)
_TOTALS_SCHEMA = schemas.schema(
    location_region=schemas.STRING,
    work_mode=schemas.STRING,
    magnitude=schemas.LONG,
    n_offers=schemas.LONG,
    n_salaries=schemas.LONG,
    salary_sum=schemas.DOUBLE,
)


def _encode_sortable_row() -> Column:
    """Encode a row as a string: a sort key (date descending, URL ascending), then its contribution as JSON."""
    sort_key = format_string(
        "%010d%s", 2**31 - unix_date("scrap_date").cast("long"), F.hex("url")
    )
    return concat_ws(
        " ",
        sort_key,
        to_json(struct(*_GROUP_COLUMNS, col("salary_equiv_monthly").alias("salary"))),
    )


def _parse_contribution(column_name: str) -> Column:
    return from_json(
        substr(column_name, instr(column_name, " ")), _CONTRIBUTION_SCHEMA
    ).alias(column_name)


def _get_changed_offers(df: DataFrame) -> DataFrame:
    """Return the current (``now``) and previous (``before``) contribution of each offer whose latest row changed."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest = (
                pa.table(batch)
                .group_by("offer_id", use_threads=False)
                .aggregate([("row", "min")])
            )
            yield from latest.select(["offer_id", "row_min"]).rename_columns(
                batch.schema.names
            ).to_batches()

    offers_df = df.where("offer_id IS NOT NULL").select(
        "offer_id", _encode_sortable_row().alias("row")
    )
    # Deduplicate offers within each Arrow batch before the shuffle.
    latest_df = offers_df.mapInArrow(deduplicate_batches, offers_df.schema)
    # In a streaming query this is the micro-batch's planning time, which stays the same on replay.
    batch_timestamp = unix_micros(current_timestamp())
    versioned_df = latest_df.select(
        "offer_id", struct("row", batch_timestamp.alias("batch")).alias("version")
    )
    state_df = versioned_df.groupBy("offer_id").agg(
        collect_set("version").alias("versions")
    )
    prior_versions = F.filter(
        "versions", lambda version: version["batch"] != batch_timestamp
    )
    changes_df = state_df.select(
        array_min("versions.row").alias("now"),
        array_min(prior_versions["row"]).alias("before"),
    )
    return changes_df.where("now IS DISTINCT FROM before").select(
        _parse_contribution("now"), _parse_contribution("before")
    )


def _apply_changes(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add each changed offer's current contribution to ``totals_df`` and retract its previous one.

    Sums are bucketed by order of magnitude, so retracting an outlier salary loses no precision for the others.
    """
    signed_df = changes_df.selectExpr(
        "stack(2, 1L, now, -1L, before) AS (sign, share)"
    ).where("share IS NOT NULL")
    deltas_df = signed_df.select("sign", "share.*").selectExpr(
        *_GROUP_COLUMNS,
        "floor(log10(abs(salary))) AS magnitude",
        "sign AS n_offers",
        "if(salary IS NULL, 0, sign) AS n_salaries",
        "sign * salary AS salary_sum",
    )
    sum_exprs = map(total, ("n_offers", "n_salaries", "salary_sum"))
    return (
        totals_df.unionByName(deltas_df)
        .groupBy(*_GROUP_COLUMNS, "magnitude")
        .agg(*sum_exprs)
        .where("n_offers > 0")
    )


def _totals_table(spark: SparkSession, output_path: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_path}/totals", _TOTALS_SCHEMA)


def read_dashboard_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest counts and mean pay that ``update_dashboard_counts`` wrote to ``output_path``."""
    table = _totals_table(spark, output_path)
    return table.read([table.latest()]).groupBy(*_GROUP_COLUMNS).agg(*pay_summary())


def update_dashboard_counts(curated_source: Arrivals, output_path: str) -> DataFrame:
    """Incrementally update and return offer counts and mean pay per region and work mode."""
    table = _totals_table(curated_source.spark, output_path)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        # Idempotent: a replayed batch starts from the same state and totals, so it rewrites the same version.
        table.write(_apply_changes(table.read([batch_id]), changes_df), batch_id + 1)

    offers_df = with_known_region(curated_source.stream(DASHBOARD_INPUT_SCHEMA))
    curated_source.for_each_batch(
        _get_changed_offers(offers_df),
        process_batch,
        f"{output_path}/progress",
        LARGE_STATE_CONF,
    )
    return read_dashboard_counts(curated_source.spark, output_path)

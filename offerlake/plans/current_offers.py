"""Maintain a table of the latest record for each offer by upserting curated batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from offerlake import schemas
from offerlake.operators.batches import is_accepted
from offerlake.operators.current import get_current_offers
from offerlake.sources.keyed import KeyedTable
from offerlake.sources.tables import conform_schema


def get_current_offer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the current offers table. An upserted row replaces the stored one unless its ``scrap_date`` is older."""
    return KeyedTable(spark, path, schemas.CURATED, ["offer_id"], [desc("scrap_date")])


def upsert_current_offers(
    history_df: DataFrame, batches_df: DataFrame, path: str
) -> KeyedTable:
    """Upsert the accepted rows of ``batches_df``, initializing the table from ``history_df`` on the first run."""
    table = get_current_offer_table(history_df.sparkSession, path)
    if table.version() == 0:
        table.merge(get_current_offers(conform_schema(history_df, table.schema)))
    table.merge(
        get_current_offers(
            conform_schema(batches_df.where(is_accepted()), table.schema)
        )
    )
    return table

"""Derive the current state of each offer, the input to all market reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    coalesce,
    desc,
    explode,
    explode_outer,
    lit,
)

from offerlake.functions.text import distinct_entries
from offerlake.operators.ranking import first_per_key


def latest_first_order() -> list[Column]:
    """Return the sort order for an offer's rows: latest load first, with ties broken by ascending URL."""
    return [desc("scrap_date"), asc("url")]


def get_current_offers(history: DataFrame) -> DataFrame:
    """Return the latest row per offer, so offers reloaded after the lookback window are counted only once."""
    return first_per_key(
        history.where("offer_id IS NOT NULL"), ["offer_id"], latest_first_order()
    )


def explode_technologies(offers: DataFrame) -> DataFrame:
    """Return one row per offer and distinct required ``technology``."""
    return offers.withColumn(
        "technology", explode(distinct_entries("technologies_required"))
    )


def explode_technologies_with_total(offers: DataFrame) -> DataFrame:
    """Like ``explode_technologies``, plus a null ``technology`` row per offer to count tags and totals in one pass."""
    tags = coalesce(distinct_entries("technologies_required"), array())
    return offers.withColumn(
        "technology", explode_outer(array_append(tags, lit(None).cast("string")))
    )

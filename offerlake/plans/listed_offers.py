"""Maintain a compact sketch of each day's listings so that rolling counts do not need to rescan them."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from offerlake import schemas
from offerlake.analytics.listings import daily_sketches
from offerlake.sources.zones import Zone

_SKETCH_SCHEMA = schemas.schema(
    scrap_date=schemas.DATE, n_cards=schemas.LONG, sketch=schemas.BINARY
)


def summarize_days(
    raw_zone: Zone, output_path: str, days: Collection[date] | None = None
) -> DataFrame:
    """Overwrite the sketches for ``days`` (default: all raw days) and return all stored sketches."""
    sketch_zone = Zone(raw_zone.spark, output_path, _SKETCH_SCHEMA)
    sketch_zone.write(daily_sketches(raw_zone.read(days)), days or ())
    return sketch_zone.read()

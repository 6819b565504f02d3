"""Curation job: transform daily enriched partitions into curated partitions."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql.functions import col

from offerlake.operators.curation import DEFAULT_VOCABULARY, CurationVocabulary, curate
from offerlake.sources.zones import Zone

log = logging.getLogger(__name__)


def curate_days(
    enriched_zone: Zone,
    curated_zone: Zone,
    days: Collection[date] | None = None,
    vocabulary: CurationVocabulary = DEFAULT_VOCABULARY,
) -> int:
    """Overwrite the curated offers for ``days`` (default: all enriched days) and return the number of rows written."""
    curated_df = curate(
        enriched_zone.read_clustered(days), wording=vocabulary
    ).withColumn("batch_date", col("scrap_date"))
    write_result = curated_zone.write(
        curated_df,
        enriched_zone.folder_days() if days is None else days,
        is_clustered=True,
    )
    log.info("Curated %d rows of %d days", write_result.n_rows, len(write_result.days))
    return write_result.n_rows

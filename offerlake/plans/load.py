"""Load job: write daily curated partitions to the history table."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from offerlake import schemas
from offerlake.operators.batches import is_accepted
from offerlake.sources.history import HistoryTable, TableStats
from offerlake.sources.zones import Zone

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Loaded and rejected row counts, and the table statistics after the load."""

    n_loaded: int
    n_rejected: int
    table: TableStats


def load_days(
    curated: Zone,
    history: HistoryTable,
    rejected: Zone,
    days: Collection[date] | None = None,
    allow_empty: bool = False,
) -> LoadReport:
    """Overwrite only the history partitions for the curated ``days`` (default: all curated days).

    The first load creates the table. Rows whose date does not match their partition are written to ``rejected``.
    A day with no accepted rows is treated as a bad batch and leaves the history unchanged, unless ``allow_empty`` is set.
    """
    history.prepare()
    batch_schema = schemas.schema(history.read().schema, batch_date=schemas.DATE)
    curated = replace(curated, schema=batch_schema)
    rejected = replace(rejected, schema=batch_schema)
    rejected_df = curated.read(days).where(~is_accepted())
    accepted_df = curated.read_clustered(days).where(is_accepted())
    days = curated.days() if days is None else days

    # Overwrite partitions with rejected rows from a previous attempt, even if this run rejects none for those days.
    stale_days = set(days).intersection(rejected.folder_days())
    reject_result = rejected.write(rejected_df, stale_days, is_clustered=True)
    load_result = history.replace_days(
        accepted_df, days if allow_empty else (), is_clustered=True
    )

    report = LoadReport(load_result.n_rows, reject_result.n_rows, history.stats())
    log.info("Loaded %d days into %s: %s", len(load_result.days), history.name, report)
    return report

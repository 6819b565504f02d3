"""One-time repair of history rows where older loads stored placeholders for unknown values."""

import logging
import uuid
from datetime import date

from offerlake.operators.quality import has_placeholder, nullify_placeholders
from offerlake.sources.days import is_in_days, count_rows_per_day
from offerlake.sources.files import glob, read_metadata, write_metadata
from offerlake.sources.history import HistoryTable
from offerlake.sources.zones import Zone

log = logging.getLogger(__name__)


def _get_staging_zone(history: HistoryTable, run_dir: str) -> Zone:
    return Zone(history.spark, f"{run_dir}/days", history.read().schema)


def _commit_repair_run(history: HistoryTable, run_dir: str) -> None:
    """Load a run's staged partitions, skipping any reloaded since staging, and mark the run as finished."""
    metadata = read_metadata(history.spark, f"{run_dir}/run.json")
    if metadata is None or metadata["is_finished"] or metadata["table"] != history.name:
        return
    current_markers = history.load_marks()
    staged_markers = {
        date.fromisoformat(day): marker for day, marker in metadata["marks"].items()
    }
    if days := [
        day
        for day, marker in staged_markers.items()
        if current_markers.get(day) == marker
    ]:
        history.replace_days(
            _get_staging_zone(history, run_dir).read(days), is_clustered=True
        )
    write_metadata(
        history.spark, f"{run_dir}/run.json", metadata | {"is_finished": True}
    )


def repair_history(history: HistoryTable, output_dir: str) -> dict[date, int]:
    """Replace placeholders with nulls, rewriting only affected partitions. Return the changed row count per day.

    Each run stages its partitions in a new directory under ``<output_dir>/repairs`` before committing them. A later
    run with the same ``output_dir`` first completes any interrupted run, and never overwrites a partition that was
    reloaded since staging.
    """
    history.prepare()
    for previous_run_dir in glob(history.spark, f"{output_dir}/repairs/*"):
        _commit_repair_run(history, previous_run_dir)

    history_df = history.read()
    load_markers = history.load_marks()
    run_dir = f"{output_dir}/repairs/{uuid.uuid4().hex}"
    changed_counts = count_rows_per_day(history_df.where(has_placeholder()))
    repaired = nullify_placeholders(
        history_df.where(is_in_days("scrap_date", changed_counts))
    )
    _get_staging_zone(history, run_dir).write(repaired, is_clustered=True)
    staged_markers = {day.isoformat(): load_markers.get(day) for day in changed_counts}
    write_metadata(
        history.spark,
        f"{run_dir}/run.json",
        {"table": history.name, "marks": staged_markers, "is_finished": False},
    )
    _commit_repair_run(history, run_dir)
    log.info(
        "Repaired %d rows of %d days", sum(changed_counts.values()), len(changed_counts)
    )
    return changed_counts

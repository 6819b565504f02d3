"""Enrichment job: add offer details to the raw listings that are not yet in the history."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offerlake import schemas
from offerlake.analytics.funnel import known_offers_daily
from offerlake.operators import intake
from offerlake.operators.board import DETAIL_FIELDS
from offerlake.operators.details import store_and_track_failures
from offerlake.operators.extraction import Field
from offerlake.session import run_concurrently
from offerlake.sources.archive import PageArchive
from offerlake.sources.days import is_in_days
from offerlake.sources.scratch import materialize
from offerlake.sources.tables import create_empty_df
from offerlake.sources.zones import Zone

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichReport:
    """Counts for one day: raw rows, distinct offer IDs in the lookback window, new offers and rows written."""

    n_raw: int = 0
    n_known: int = 0
    n_new: int = 0
    n_enriched: int = 0


def get_parse_failures_zone(enriched: Zone) -> Zone:
    """Return the zone that records which of the fetches used by ``enriched`` had field extraction failures."""
    return Zone(
        enriched.spark, f"{enriched.path}/_parse_failures", schemas.PARSE_FAILURES
    )


def _build_reports(
    days: list[date], **daily_counts: DataFrame
) -> dict[date, EnrichReport]:
    """Build the reports for ``days`` in one job, from a ``(day, count)`` DataFrame for each report field."""
    labelled_dfs = (
        counts_df.select("*", lit(name)) for name, counts_df in daily_counts.items()
    )
    metrics = {
        (day, name): count
        for day, count, name in reduce(DataFrame.union, labelled_dfs).collect()
    }
    return {
        day: EnrichReport(
            **{name: metrics.get((day, name), 0) for name in daily_counts}
        )
        for day in days
    }


def _write_details(
    taken: DataFrame,
    archive: PageArchive,
    enriched: Zone,
    days: list[date],
    fields: Mapping[str, Field],
) -> None:
    """Overwrite the partitions for ``days`` with the details of the offers in ``taken`` and their parse failures."""
    details_df = intake.enrich_with_details(taken, archive.holding(taken), fields)
    _, failures_df = store_and_track_failures(
        details_df, partial(enriched.write, days=days, is_clustered=len(days) == 1)
    )
    failures_zone = get_parse_failures_zone(enriched)
    stale_days = set(days).intersection(failures_zone.folder_days())
    if stale_days or failures_df is not None:
        failures_zone.write(
            (
                create_empty_df(enriched.spark, failures_zone.schema)
                if failures_df is None
                else failures_df
            ),
            stale_days,
        )


def enrich_days(
    raw_zone: Zone,
    history_df: DataFrame,
    archive: PageArchive,
    enriched: Zone,
    days: Collection[date] | None = None,
    lookback: int = intake.LOOKBACK_DAYS,
    budget: int | None = None,
    in_sequence: bool = False,
    fields: Mapping[str, Field] = DETAIL_FIELDS,
) -> dict[date, EnrichReport]:
    """Overwrite the enriched offers for ``days`` (default: all raw days). Days with no offers get an empty partition.

    ``budget`` caps the number of new offers per day, in crawl order. New offers and counts are computed against
    ``history_df`` as given or, with ``in_sequence``, as if the earlier days had already been loaded.
    """
    listings_df = raw_zone.read(days)
    days = raw_zone.days() if days is None else sorted(days)
    if not days:
        enriched.write(create_empty_df(raw_zone.spark, enriched.schema))
        return {}
    in_sequence = in_sequence and len(days) > 1
    if in_sequence and budget is not None:
        raise ValueError(
            "What a budget admits depends on the days before, so enrich one day at a time"
        )

    loads_df = intake.filter_recent_history(
        history_df, days[0], days[-1], lookback
    ).select("offer_id", "scrap_date")
    if in_sequence:
        loads_df = loads_df.where(~is_in_days("scrap_date", days))
    new_df = selected_df = materialize(
        intake.attach_pages(
            intake.find_new_offers(listings_df, loads_df, lookback), archive.fetches
        )
    )
    if budget is not None:
        selected_df = materialize(intake.cap_offers(new_df, budget))
    selected_df = selected_df.where("fetch_id IS NOT NULL")
    if in_sequence:
        selected_df = materialize(intake.replay_intakes(selected_df, lookback))
        batch_loads_df = selected_df.select(*loads_df.columns)
        new_df, loads_df = intake.drop_known_offers(
            new_df, batch_loads_df.hint("merge"), lookback
        ), loads_df.union(batch_loads_df)

    n_raw, n_new, n_enriched = (
        df.groupBy("scrap_date").count() for df in (listings_df, new_df, selected_df)
    )
    n_known = known_offers_daily(loads_df, lookback)
    write_details = partial(
        _write_details, selected_df, archive, enriched, days, fields
    )
    build_reports = partial(
        _build_reports,
        days,
        n_raw=n_raw,
        n_known=n_known,
        n_new=n_new,
        n_enriched=n_enriched,
    )
    _, reports = run_concurrently(raw_zone.spark, call, [write_details, build_reports])
    for day, report in reports.items():
        log.info("Enriched %s: %s", day, report)
    return reports

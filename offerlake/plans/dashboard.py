"""Rebuild the tables that the dashboard reads."""

from pyspark.sql import DataFrame

from offerlake.analytics import market, technologies
from offerlake.operators.current import get_current_offers
from offerlake.session import run_concurrently
from offerlake.sources.files import overwrite_table
from offerlake.sources.scratch import materialize

DASHBOARD_TABLES = {
    "summary": market.dashboard_summary,
    "salary_distribution": market.salary_distribution,
    "offers_by_region": market.offers_by_region,
    "technology_demand": technologies.technology_demand,
}

_INPUT_COLUMNS = (
    "date_added",
    "location_region",
    "specialization_general",
    "position_level",
    "salary_equiv_monthly",
    "technologies_required",
    "technologies_optional",
)


def refresh_dashboard(history_df: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Overwrite each dashboard table at ``<output_path>/<table>`` and return the written tables by name.

    The history is read once, so the tables are consistent with each other even if a load runs concurrently.
    """
    offers_df = materialize(get_current_offers(history_df).select(*_INPUT_COLUMNS))

    def rebuild_table(name: str) -> DataFrame:
        return overwrite_table(DASHBOARD_TABLES[name](offers_df), output_path, name)

    return dict(
        zip(
            DASHBOARD_TABLES,
            run_concurrently(history_df.sparkSession, rebuild_table, DASHBOARD_TABLES),
        )
    )

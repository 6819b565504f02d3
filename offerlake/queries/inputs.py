"""Shared query inputs, as Spark helpers and SQL subqueries."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators.current import get_current_offers
from offerlake.sources.archive import PageArchive
from offerlake.sources.days import cluster_scan_by_day
from offerlake.sources.history import HistoryTable
from offerlake.sources.scratch import scratch_folder
from offerlake.sources.tables import read_table, table_path

# Session config key for the path of a persistent ``detail_pages`` index, such as a data lake's ``page_index``.
PAGE_INDEX_KEY = "spark.offerlake.pageIndex"

CURRENT_OFFERS_SQL = """(
    SELECT *, list_distinct(list_filter(technologies_required, lambda tag: tag <> '')) AS tags
    FROM offer_history WHERE offer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY scrap_date DESC, url) = 1
)"""

OFFER_TAGS_SQL = f"(SELECT *, unnest(tags) AS technology FROM {CURRENT_OFFERS_SQL})"

CARDS_SQL = """(
    SELECT *, regexp_extract(url, ',oferta,([0-9]+)', 1) AS offer_id
    FROM raw_listings WHERE regexp_matches(url, ',oferta,[0-9]')
)"""


def read_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each offer in ``offer_history``."""
    return get_current_offers(read_table(spark, data_dir, "offer_history"))


def open_page_archive(spark: SparkSession, data_dir: str) -> PageArchive:
    """Open ``detail_pages`` with the session's configured index, falling back to a scratch index for this query."""
    index_path = spark.conf.get(PAGE_INDEX_KEY, None) or scratch_folder(
        spark, "page_index"
    )
    return PageArchive(spark, table_path(data_dir, "detail_pages"), index_path)


def create_scratch_history(spark: SparkSession) -> HistoryTable:
    """Return a handle to a not-yet-created history table with its own namespace and scratch directory."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    namespace = warehouse_dir.rpartition("/")[2].replace("-", "_")
    return HistoryTable(
        spark, f"{namespace}.offer_history", f"{warehouse_dir}/offer_history"
    )


def copy_history_to_scratch(spark: SparkSession, data_dir: str) -> HistoryTable:
    """Copy ``offer_history`` to a scratch table so jobs can load into it without modifying the input."""
    history = create_scratch_history(spark)
    history.replace_days(
        cluster_scan_by_day(read_table(spark, data_dir, "offer_history")),
        is_clustered=True,
    )
    return history

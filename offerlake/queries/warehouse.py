"""Queries on the history table: growth, data quality and point-in-time snapshots."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.analytics import timeline
from offerlake.operators import batches
from offerlake.operators.quality import summarize_check_failures
from offerlake.plans.validate import validate_offers
from offerlake.queries.inputs import CURRENT_OFFERS_SQL
from offerlake.sources.scratch import scratch_folder
from offerlake.sources.tables import read_table, table_path

_CALENDAR_SQL = """(
    SELECT unnest(generate_series(min(scrap_date), max(scrap_date), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM offer_history
)"""


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_history")


def _read_batches_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending batches, inferring the schema from their files because it may have drifted."""
    return spark.read.parquet(table_path(data_dir, "curated_batches"))


HISTORY_STATS_SQL = """
SELECT *, n_offers - n_first AS n_reloaded,
    (sum(n_rows) OVER (ORDER BY scrap_date))::BIGINT AS total_rows,
    (sum(n_first) OVER (ORDER BY scrap_date))::BIGINT AS total_offers
FROM (
    SELECT scrap_date, count(*) AS n_rows, count(DISTINCT offer_id) AS n_offers,
        count(DISTINCT offer_id) FILTER (scrap_date = first_day) AS n_first
    FROM (SELECT *, min(scrap_date) OVER (PARTITION BY offer_id) AS first_day FROM offer_history)
    GROUP BY scrap_date
)
"""


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows and offers by scrape date, with running totals."""
    return timeline.history_stats(_read_history(spark, data_dir))


UNION_BATCHES_SQL = """
SELECT * FROM offer_history UNION ALL BY NAME SELECT * EXCLUDE (parser_build) FROM curated_batches
"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history table with the pending curated batches."""
    return batches.union_batches(
        _read_history(spark, data_dir),
        _read_batches_with_inferred_schema(spark, data_dir),
    )


RELOAD_DIFF_SQL = """
WITH incoming AS (
    SELECT DISTINCT scrap_date, url, to_json(b) AS fresh FROM curated_batches b WHERE scrap_date = batch_date
),
present AS (
    SELECT DISTINCT scrap_date, url, to_json(h) AS kept FROM offer_history h
    WHERE scrap_date IN (SELECT scrap_date FROM incoming)
),
compared AS (
    SELECT scrap_date, url, if(kept IS NULL, 'added', if(fresh IS NULL, 'removed', 'changed')) AS change_kind,
        list_sort(list_filter(list_intersect(json_keys(fresh), json_keys(kept)),
            lambda name: json_extract(fresh, name)::VARCHAR IS DISTINCT FROM json_extract(kept, name)::VARCHAR
        )) AS names
    FROM incoming FULL JOIN present USING (scrap_date, url)
)
SELECT scrap_date, url, change_kind, if(change_kind = 'changed', array_to_string(names, ','), NULL) AS changed_columns
FROM compared WHERE change_kind <> 'changed' OR len(names) > 0
"""


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the history rows that loading the pending batches would add, remove or change."""
    return batches.compute_reload_diff(
        _read_batches_with_inferred_schema(spark, data_dir),
        _read_history(spark, data_dir),
    )


VALIDATE_HISTORY_SQL = """
SELECT url, scrap_date, check_name, offer_id, count(*) AS n_copies FROM (
    SELECT url, scrap_date, offer_id, unnest([
        if(offer_id IS NULL OR offer_id = '', 'missing_id', NULL),
        if(job_title IS NULL OR job_title = '', 'missing_title', NULL),
        if(count(offer_id) OVER (PARTITION BY offer_id, scrap_date) > 1, 'repeated_key', NULL),
        if((salary_min IS NULL) <> (salary_max IS NULL), 'open_salary', NULL),
        if(salary_min > salary_max, 'reversed_salary', NULL),
        if(salary_equiv_monthly < 2000 OR salary_equiv_monthly > 200000, 'implausible_salary', NULL),
        if(date_added > scrap_date, 'posted_in_future', NULL),
        if(valid_until < date_added, 'expired_before_posted', NULL)]) AS check_name
    FROM offer_history
) WHERE check_name IS NOT NULL GROUP BY ALL
"""


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine history rows that fail data quality checks and report the failed checks."""
    validation = validate_offers(
        _read_history(spark, data_dir), scratch_folder(spark, "validated")
    )
    return summarize_check_failures(validation.quarantine)


LOAD_VOLUME_ALERTS_SQL = f"""
WITH days AS (
    SELECT calendar_day, count(scrap_date) AS n_rows
    FROM {_CALENDAR_SQL} LEFT JOIN offer_history ON scrap_date = calendar_day GROUP BY ALL
)
SELECT *, CASE WHEN n_rows = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'no_baseline'
    WHEN n_rows < usual_rows / 2 THEN 'low' WHEN n_rows > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status
FROM (
    SELECT *, (SELECT avg(e.n_rows) FROM days e
        WHERE d.calendar_day - e.calendar_day IN (7, 14, 21, 28) AND e.n_rows > 0) AS usual_rows
    FROM days d
)
"""


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a missing load or an abnormally low or high row count."""
    return timeline.load_volume_alerts(_read_history(spark, data_dir))


OPEN_OFFERS_DAILY_SQL = f"""
SELECT calendar_day, count(offer_id) AS n_open, count(*) FILTER (date_added = calendar_day) AS n_opened,
    count(*) FILTER (valid_until = calendar_day) AS n_expiring
FROM {_CALENDAR_SQL} LEFT JOIN {CURRENT_OFFERS_SQL} ON calendar_day BETWEEN date_added AND valid_until
GROUP BY calendar_day
"""


def open_offers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, newly posted and expiring offers for each calendar day."""
    return timeline.open_offers_daily(_read_history(spark, data_dir))


MONTH_END_SNAPSHOTS_SQL = f"""
WITH known AS (
    SELECT snapshot_day, specialization_general, salary_equiv_monthly, valid_until >= snapshot_day AS is_open
    FROM (SELECT DISTINCT last_day(calendar_day) AS snapshot_day FROM {_CALENDAR_SQL})
    JOIN offer_history ON scrap_date <= snapshot_day WHERE offer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, offer_id ORDER BY scrap_date DESC, url) = 1
)
SELECT snapshot_day, specialization_general, count(*) AS n_known, count(*) FILTER (is_open) AS n_open,
    avg(salary_equiv_monthly) FILTER (is_open) AS avg_open_salary
FROM known GROUP BY ALL
"""


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of market metrics by job type for each month end."""
    return timeline.month_end_snapshots(_read_history(spark, data_dir))


OFFER_VERSIONS_SQL = """
WITH loads AS (
    SELECT *, (job_title, company_name, work_mode, salary_min, salary_max) AS state
    FROM offer_history WHERE offer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY offer_id, scrap_date ORDER BY url) = 1
),
numbered AS (
    SELECT *, (count(*) FILTER (is_new) OVER (PARTITION BY offer_id ORDER BY scrap_date))::INTEGER AS version_no
    FROM (SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY offer_id ORDER BY scrap_date) AS is_new
        FROM loads)
)
SELECT offer_id, version_no, min(scrap_date) AS version_from,
    lead(min(scrap_date)) OVER (PARTITION BY offer_id ORDER BY version_no) AS version_to, count(*) AS n_loads,
    job_title, company_name, work_mode, salary_min, salary_max
FROM numbered GROUP BY offer_id, version_no, job_title, company_name, work_mode, salary_min, salary_max
"""


def offer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 versions of each offer, tracking changes to its title, company, work mode and salary."""
    return timeline.offer_versions(_read_history(spark, data_dir))

"""Queries on offers, salaries and companies, using the latest record for each offer."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.analytics import (
    competitors,
    entities,
    market,
    requirements,
    salaries,
    titles,
)
from offerlake.operators.curation import with_identity, with_location, with_salary
from offerlake.operators.current import get_current_offers
from offerlake.plans.dashboard import refresh_dashboard
from offerlake.queries.inputs import (
    CURRENT_OFFERS_SQL,
    OFFER_TAGS_SQL,
    read_current_offers,
)
from offerlake.queries.normalization import NORMALIZED_SQL
from offerlake.sources.files import glob
from offerlake.sources.scratch import scratch_folder
from offerlake.sources.tables import read_table, table_path

SALARY_DISTRIBUTION_SQL = f"""
SELECT floor(salary_equiv_monthly / 5000)::BIGINT * 5000 AS bucket_from, count(*) AS n_offers
FROM {CURRENT_OFFERS_SQL} WHERE salary_equiv_monthly IS NOT NULL GROUP BY ALL
"""


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers by monthly salary in buckets of 5,000."""
    return market.salary_distribution(read_current_offers(spark, data_dir))


OFFERS_BY_REGION_SQL = f"""
SELECT nullif(location_region, '') AS location_region, count(*) AS n_offers FROM {CURRENT_OFFERS_SQL} GROUP BY 1
"""


def offers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers by region."""
    return market.offers_by_region(read_current_offers(spark, data_dir))


OFFERS_PER_COMPANY_SQL = (
    f"SELECT company_name, count(*) AS n_offers FROM {CURRENT_OFFERS_SQL} GROUP BY ALL"
)


def offers_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers by company."""
    return market.offers_per_company(read_current_offers(spark, data_dir))


POSTING_TREND_SQL = f"""
SELECT grain, date_trunc(grain, date_added)::DATE AS period, count(*) AS n_offers
FROM (SELECT date_added, unnest(['day', 'week', 'month']) AS grain FROM {CURRENT_OFFERS_SQL})
WHERE date_added IS NOT NULL GROUP BY ALL
"""


def posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new postings by day, week and month."""
    return market.posting_trend(read_current_offers(spark, data_dir))


WORK_TERMS_TREND_SQL = f"""
SELECT posted_month, field_name, class_name, count(*) AS n_offers, count(*) / any_value(in_month) AS offer_share
FROM (
    SELECT date_trunc('month', date_added)::DATE AS posted_month,
        count(*) OVER (PARTITION BY date_trunc('month', date_added)) AS in_month,
        unnest(['work_mode', 'contract_type', 'work_schedule', 'position_level']) AS field_name,
        unnest([work_mode, contract_type, work_schedule, position_level]) AS class_name
    FROM {CURRENT_OFFERS_SQL} WHERE date_added IS NOT NULL
) GROUP BY ALL
"""


def work_terms_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of postings for each work mode, contract type, schedule and seniority level."""
    return market.work_terms_trend(read_current_offers(spark, data_dir))


COMPANY_PROFILES_SQL = f"""
WITH favourites AS (
    SELECT company_name, first(technology ORDER BY n DESC, technology) AS top_technology
    FROM (SELECT company_name, technology, count(*) AS n FROM {OFFER_TAGS_SQL} GROUP BY ALL) GROUP BY ALL
)
SELECT company_name, count(*) AS n_offers, count(DISTINCT nullif(location_city, '')) AS n_cities,
    count(*) FILTER (work_mode = 'remote') AS n_remote, count(salary_equiv_monthly) AS n_salaries,
    avg(salary_equiv_monthly) AS avg_salary, min(date_added) AS first_posted, max(date_added) AS last_posted,
    top_technology
FROM {CURRENT_OFFERS_SQL} LEFT JOIN favourites USING (company_name) WHERE company_name IS NOT NULL GROUP BY ALL
"""


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's offer volume, cities, remote work, salaries and most frequently required technology."""
    return market.company_profiles(read_current_offers(spark, data_dir))


DASHBOARD_REFRESH_SQL = f"""
SELECT coalesce(nullif(concat_ws(',',
        if(grouping(posted_month) = 0, 'posted_month', NULL),
        if(grouping(location_region) = 0, 'location_region', NULL),
        if(grouping(specialization_general) = 0, 'specialization_general', NULL),
        if(grouping(position_level) = 0, 'position_level', NULL)), ''), 'total') AS grouped_by,
    posted_month, location_region, specialization_general, position_level,
    count(*) AS n_offers, count(salary) AS n_salaries, avg(salary) AS avg_salary
FROM (
    SELECT date_trunc('month', date_added)::DATE AS posted_month, nullif(location_region, '') AS location_region,
        specialization_general, position_level, salary_equiv_monthly AS salary
    FROM {CURRENT_OFFERS_SQL}
)
GROUP BY CUBE (posted_month, location_region, specialization_general, position_level) HAVING count(*) > 0
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard tables and return the summary cube over all filter dimensions."""
    history = read_table(spark, data_dir, "offer_history")
    return refresh_dashboard(history, scratch_folder(spark, "dashboard"))["summary"]


SALARY_BY_CITY_TECHNOLOGY_SQL = f"""
SELECT location_city, technology, count(*) AS n_offers, avg(salary_equiv_monthly) AS avg_salary
FROM {OFFER_TAGS_SQL} WHERE salary_equiv_monthly IS NOT NULL AND location_city <> '' GROUP BY ALL
"""


def salary_by_city_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean monthly salary by city and required technology."""
    return salaries.salary_by_city_technology(read_current_offers(spark, data_dir))


SALARY_REPORT_FROM_ENRICHED_SQL = (
    f"WITH offer_history AS {NORMALIZED_SQL} {SALARY_BY_CITY_TECHNOLOGY_SQL}"
)


def salary_report_from_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean monthly salary by city and technology directly from uncurated offer text."""
    current_offers = get_current_offers(
        with_identity(read_table(spark, data_dir, "enriched_offers"))
    )
    return salaries.salary_by_city_technology(
        with_location(with_salary(current_offers))
    )


SALARY_BENCHMARKS_SQL = f"""
SELECT specialization_general, position_level, contract_type,
    count(*) AS n_offers, count(salary_equiv_monthly) AS n_salaries,
    quantile_cont(salary_equiv_monthly, 0.25) AS salary_p25,
    quantile_cont(salary_equiv_monthly, 0.5) AS salary_median,
    quantile_cont(salary_equiv_monthly, 0.75) AS salary_p75
FROM {CURRENT_OFFERS_SQL} GROUP BY ALL
"""


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles by job type, seniority and contract type."""
    return salaries.salary_benchmarks(read_current_offers(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly salary quantiles for each required technology."""
    return salaries.approx_salary_quantiles(read_current_offers(spark, data_dir))


def approx_common_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent requirement lines with approximate counts."""
    return requirements.approx_common_requirements(read_current_offers(spark, data_dir))


REPOST_GROUPS_SQL = f"""
WITH RECURSIVE offers AS {CURRENT_OFFERS_SQL},
links AS (
    SELECT a.offer_id, b.offer_id AS other FROM offers a JOIN offers b
    ON a.company_name = b.company_name AND coalesce(a.location_city, '') = coalesce(b.location_city, '')
    WHERE abs(a.scrap_date - b.scrap_date) <= 45 AND (a.job_title = b.job_title
        OR (len(a.responsibilities_list) > 0 AND a.responsibilities_list = b.responsibilities_list))
),
reach AS (
    SELECT offer_id, offer_id AS other FROM offers
    UNION SELECT r.offer_id, l.other FROM reach r JOIN links l ON l.offer_id = r.other
)
SELECT offer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offers that are reposts of the same vacancy under different IDs."""
    return entities.repost_groups(read_current_offers(spark, data_dir))


def canonical_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map job titles to canonical roles across languages, learning from ``title_labels`` if available."""
    has_labels = glob(spark, table_path(data_dir, "title_labels"))
    labels = read_table(spark, data_dir, "title_labels") if has_labels else None
    return titles.canonical_job_titles(read_current_offers(spark, data_dir), labels)


def similar_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's top five matches by tag similarity among other companies' offers of the same seniority."""
    return competitors.similar_offers(read_current_offers(spark, data_dir))

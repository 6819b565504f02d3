"""Queries that find job board values not covered by the vocabularies or the technology dictionary."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from offerlake.analytics import upkeep
from offerlake.functions.vocabulary import (
    POSITION_LEVELS,
    SALARY_PERIODS,
    SPECIALIZATIONS,
)
from offerlake.operators.curation import DEFAULT_VOCABULARY, CurationVocabulary
from offerlake.queries.inputs import CURRENT_OFFERS_SQL, read_current_offers
from offerlake.queries.normalization import NORMALIZED_SQL
from offerlake.sources.tables import read_table

UNPARSED_VALUES_SQL = f"""
SELECT miss[1] AS field_name, miss[2] AS raw_text,
    count(*) AS n_rows, min(scrap_date) AS first_day, max(scrap_date) AS last_day
FROM (
    SELECT scrap_date, unnest([
        ['salary_raw', if(salary_avg IS NULL, raw.salary_raw, NULL)],
        ['salary_unit_raw', if(salary_period = 'unknown', raw.salary_unit_raw, NULL)],
        ['valid_until_raw', if(valid_until IS NULL, raw.valid_until_raw, NULL)],
        ['date_added_raw', if(date_added IS NULL, raw.date_added_raw, NULL)],
        ['location', if(location_city IS NULL, raw.location, NULL)],
        ['contract_type', if(contract_type = 'unknown', raw.contract_type, NULL)],
        ['work_schedule', if(work_schedule = 'unknown', raw.work_schedule, NULL)],
        ['position_level', if(position_level = 'unknown', raw.position_level, NULL)],
        ['work_mode', if(work_mode = 'unknown', raw.work_mode, NULL)]]) AS miss
    FROM {NORMALIZED_SQL}
)
WHERE miss[2] IS NOT NULL GROUP BY ALL
"""


def unparsed_values(
    spark: SparkSession, data_dir: str, wording: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return raw values that failed to parse, to show where the vocabularies need extending."""
    return upkeep.unparsed_values(
        read_table(spark, data_dir, "enriched_offers"), wording
    )


UNMAPPED_SPECIALIZATIONS_SQL = f"""
WITH labels AS (SELECT *, translate(lower(unnest(raw.specialization)), '[]', '') AS label FROM {NORMALIZED_SQL}),
terms AS (
    SELECT *, trim(unnest(regexp_split_to_array(regexp_replace(label, '[[:space:]]+', ' ', 'g'), '[,&/]')), ' ') AS term
    FROM labels
),
copies AS (SELECT url, scrap_date, count(*) AS n FROM enriched_offers GROUP BY ALL)
SELECT term, sum(n)::BIGINT AS n_rows, min(scrap_date) AS first_day, max(scrap_date) AS last_day,
    sum(if(specialization_general IS NULL, n, 0))::BIGINT AS n_untyped
FROM (SELECT DISTINCT url, scrap_date, specialization_general, term FROM terms) JOIN copies USING (url, scrap_date)
WHERE term <> '' AND term NOT IN {[key for keys in SPECIALIZATIONS.values() for key in keys]} GROUP BY term
"""


def unmapped_specializations(
    spark: SparkSession, data_dir: str, wording: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return category terms with no job type mapping, and the number of unclassified rows for each."""
    return upkeep.unmapped_specializations(
        read_table(spark, data_dir, "enriched_offers"), wording
    )


_JUNIOR_BEFORE_MID = (
    "director",
    "manager",
    "expert",
    "senior",
    "junior",
    "mid",
    "intern",
)

# Fixes two default vocabulary errors: "młodszy specjalista" (junior) maps to mid, and "rocznie" (yearly) pay is treated as monthly.
CORRECTED_VOCABULARY = replace(
    DEFAULT_VOCABULARY,
    position_levels={level: POSITION_LEVELS[level] for level in _JUNIOR_BEFORE_MID},
    salary_periods={**SALARY_PERIODS, "year": (*SALARY_PERIODS["year"], "roczn")},
)

WORDING_CHANGES_SQL = f"""
SELECT field_name, old_value, new_value, count(*) AS n_rows, min(scrap_date) AS first_day, max(scrap_date) AS last_day
FROM (
    SELECT 'position_level' AS field_name, 'mid' AS old_value, 'junior' AS new_value, scrap_date FROM {NORMALIZED_SQL}
    WHERE position_level = 'mid' AND regexp_matches(lower(raw.position_level), 'młodszy|junior|asystent|assistant')
    UNION ALL
    SELECT 'salary_period', 'unknown', 'year', scrap_date FROM {NORMALIZED_SQL}
    WHERE salary_period = 'unknown' AND contains(lower(raw.salary_unit_raw), 'roczn')
) GROUP BY ALL
"""


def wording_changes(
    spark: SparkSession,
    data_dir: str,
    wording: CurationVocabulary = CORRECTED_VOCABULARY,
) -> DataFrame:
    """Count the rows that would change under ``wording``, which by default fixes two known misclassifications."""
    return upkeep.wording_changes(
        read_table(spark, data_dir, "enriched_offers"), wording
    )


SUGGESTED_ALIASES_SQL = rf"""
WITH missed AS (
    SELECT offer_id, lower(tag) AS spelling, min(tag) AS written
    FROM (SELECT offer_id, trim(unnest(tags), ' ') AS tag FROM {CURRENT_OFFERS_SQL})
    WHERE tag <> '' AND lower(tag) NOT IN (SELECT spelling FROM tech_aliases) GROUP BY ALL
),
stems AS (
    SELECT spelling, coalesce(nullif(regexp_replace(spelling, ' v?[0-9][0-9.]*$|[^\pL0-9+#]', '', 'g'), ''), spelling)
        AS stem
    FROM (SELECT spelling FROM missed UNION SELECT spelling FROM tech_aliases)
),
usual AS (
    SELECT stem, first(written ORDER BY n DESC, written) AS name
    FROM (SELECT stem, written, count(*) AS n FROM missed JOIN stems USING (spelling) GROUP BY ALL) GROUP BY stem
),
known AS (SELECT stem, min(technology) AS name FROM tech_aliases JOIN stems USING (spelling) GROUP BY stem)
SELECT spelling, coalesce(known.name, usual.name) AS technology, count(*) AS n_offers, known.name IS NULL AS is_new
FROM missed JOIN stems USING (spelling) JOIN usual USING (stem) LEFT JOIN known USING (stem) GROUP BY ALL
"""


def suggest_tech_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest alias mappings for required tags missing from the technology dictionary."""
    aliases = read_table(spark, data_dir, "tech_aliases")
    return upkeep.suggest_tech_aliases(read_current_offers(spark, data_dir), aliases)

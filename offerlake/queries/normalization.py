"""Queries that normalize enriched offers and apply user-supplied lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.functions import vocabulary
from offerlake.functions.vocabulary import LETTERS, Rules
from offerlake.operators import curation, dictionary
from offerlake.queries.inputs import CURRENT_OFFERS_SQL, read_current_offers
from offerlake.sources.tables import read_table

_SALARY_COLUMNS = (
    "salary_min",
    "salary_max",
    "salary_avg",
    "salary_type",
    "salary_period",
    "salary_equiv_monthly",
)


def _build_classification_sql(column: str, rules: Rules) -> str:
    patterns = {name: "|".join(terms) for name, terms in rules.items()}
    cases = (
        f"WHEN regexp_matches(lower({column}), '{pattern}') THEN '{name}'"
        for name, pattern in patterns.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'unknown' END"


def _build_group_mapping_sql(value: str, groups: Rules) -> str:
    cases = (
        f"WHEN {value} IN {list(keys)} THEN {name!r}" for name, keys in groups.items()
    )
    return f"CASE {' '.join(cases)} END"


# Selects the curated columns along with the original enriched row as the ``raw`` struct.
NORMALIZED_SQL = rf"""(
    WITH texts AS (
        SELECT e AS raw,
            regexp_extract(lower(valid_until_raw),
                '\([[:space:]]*[dt]o[[:space:]]*([0-9]{{1,2}})[[:space:]]*([{LETTERS}]{{3,}})[[:space:]]*\)',
                ['d', 'm']) AS deadline,
            regexp_extract(lower(date_added_raw), '[0-9][[:space:]]+([{LETTERS}]+)', 1) AS posted_month,
            try_cast(regexp_extract(date_added_raw, '[0-9]{{4}}') AS INTEGER) AS posted_year,
            list_transform(
                string_split(regexp_replace(replace(translate(lower(salary_raw), '–,', '-.'), 'zł', ''),
                    '[[:space:]\x{{A0}}\x{{202F}}]', '', 'g'), '-'),
                lambda piece: try_cast(regexp_extract(piece, '[0-9]+(\.[0-9]+)?') AS DOUBLE)) AS amounts,
            string_split(regexp_replace(replace(replace(
                regexp_replace(lower(location), '{"|".join(vocabulary.LOCATION_LABELS)}', '', 'g'),
                '(', ','), ')', ''), '[[:space:]]+', ' ', 'g'), ',') AS address,
            flatten(list_transform(specialization, lambda label: regexp_split_to_array(
                regexp_replace(translate(lower(label), '[]', ''), '[[:space:]]+', ' ', 'g'), '[,&/]'))) AS labels
        FROM enriched_offers e
    ), pieces AS (
        SELECT *,
            {_build_group_mapping_sql("deadline.m", vocabulary.SHORT_MONTHS)} AS last_month,
            amounts[1] AS salary_min,
            amounts[least(len(amounts), 2)] AS salary_max,
            {_build_classification_sql("raw.salary_unit_raw", vocabulary.SALARY_PERIODS)} AS salary_period,
            {_build_classification_sql("raw.position_level", vocabulary.POSITION_LEVELS)} AS position_level,
            nullif(regexp_extract(array_to_string(address, ','), '{"|".join(vocabulary.CITIES)}'), '') AS city,
            nullif(regexp_extract(address[-1], '[{LETTERS}]+'), '') AS town,
            trim(address[-1], ' ') AS region
        FROM texts
    )
    SELECT raw,
        nullif(regexp_extract(raw.url, ',oferta,([0-9]+)', 1), '') AS offer_id,
        raw.job_title,
        trim(regexp_replace(raw.company_name, ' O firmie| About the company', '', 'g'), ' ') AS company_name,
        {_build_classification_sql("raw.contract_type", vocabulary.CONTRACT_TYPES)} AS contract_type,
        {_build_classification_sql("raw.work_schedule", vocabulary.WORK_SCHEDULES)} AS work_schedule,
        position_level,
        {_build_classification_sql("raw.work_mode", vocabulary.WORK_MODES)} AS work_mode,
        raw.responsibilities_list, raw.requirements_mandatory, raw.requirements_optional,
        raw.technologies_required, raw.technologies_optional, raw.url,
        try_cast((year(raw.scrap_date) + (last_month < month(raw.scrap_date))::INTEGER)
            || '-' || last_month || '-' || deadline.d AS DATE) AS valid_until,
        try_cast(if(posted_year >= 1000, posted_year, NULL)
            || '-' || {_build_group_mapping_sql("posted_month", vocabulary.LONG_MONTHS)}
            || '-' || regexp_extract(raw.date_added_raw, '[0-9]{{1,2}}') AS DATE) AS date_added,
        salary_min, salary_max,
        (salary_min + salary_max) / 2 AS salary_avg,
        if(salary_min IS NULL, 'none', if(salary_min = salary_max, 'single', 'range')) AS salary_type,
        salary_period,
        CASE salary_period WHEN 'hour' THEN salary_avg * 160 WHEN 'year' THEN salary_avg / 12
            ELSE salary_avg END AS salary_equiv_monthly,
        list_position({list(vocabulary.POSITION_RANKS)}, position_level) AS position_rank,
        list_aggregate(list_transform(
            string_split(coalesce(city, CASE WHEN NOT (
                regexp_matches(town, 'skie$|lia$|^kujawsko|^warmińsko')
                OR regexp_matches(town, '{"|".join(vocabulary.POLISH_REGION_WORDS)}')
                OR regexp_matches(town[2:], '{"|".join(vocabulary.ENGLISH_REGION_WORDS)}')) THEN town END), ' '),
            lambda word: upper(word[1]) || word[2:]), 'string_agg', ' ') AS location_city,
        CASE WHEN len(address) > 1 AND regexp_full_match(region, '[{LETTERS} ]+')
            THEN coalesce((MAP {vocabulary.REGION_NAMES})[region], region) END AS location_region,
        list_any_value(list_transform(labels,
            lambda label: {_build_group_mapping_sql("trim(label, ' ')", vocabulary.SPECIALIZATIONS)})) AS specialization_general,
        raw.scrap_date
    FROM pieces
)"""


def _read_enriched_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enriched_offers")


CLEAN_ID_AND_COMPANY_SQL = (
    f"SELECT url, scrap_date, offer_id, company_name FROM {NORMALIZED_SQL}"
)


def clean_id_and_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the offer ID from the URL and strip link text from the company name."""
    return curation.with_identity(_read_enriched_offers(spark, data_dir)).select(
        "url", "scrap_date", "offer_id", "company_name"
    )


EXPIRY_DATE_SQL = f"SELECT url, scrap_date, valid_until FROM {NORMALIZED_SQL}"


def expiry_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the expiry date from the validity text, inferring the missing year from the scrape date."""
    return curation.with_dates(_read_enriched_offers(spark, data_dir)).select(
        "url", "scrap_date", "valid_until"
    )


POSTED_DATE_SQL = f"SELECT url, scrap_date, date_added FROM {NORMALIZED_SQL}"


def posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posting date from Polish text."""
    return curation.with_dates(_read_enriched_offers(spark, data_dir)).select(
        "url", "scrap_date", "date_added"
    )


NORMALIZE_SALARY_SQL = (
    f"SELECT url, scrap_date, {', '.join(_SALARY_COLUMNS)} FROM {NORMALIZED_SQL}"
)


def normalize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse salary text into its bounds, midpoint, type, period and monthly equivalent."""
    return curation.with_salary(_read_enriched_offers(spark, data_dir)).select(
        "url", "scrap_date", *_SALARY_COLUMNS
    )


CLASSIFY_WORK_TERMS_SQL = f"SELECT url, scrap_date, contract_type, work_schedule, work_mode FROM {NORMALIZED_SQL}"


def classify_work_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each row's contract type, work schedule and work mode."""
    classified = curation.with_work_terms(_read_enriched_offers(spark, data_dir))
    return classified.select(
        "url", "scrap_date", "contract_type", "work_schedule", "work_mode"
    )


CLASSIFY_SENIORITY_SQL = (
    f"SELECT url, scrap_date, position_level, position_rank FROM {NORMALIZED_SQL}"
)


def classify_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a seniority level and its rank from 1 to 7."""
    classified = curation.with_seniority(_read_enriched_offers(spark, data_dir))
    return classified.select("url", "scrap_date", "position_level", "position_rank")


LOCATION_CITY_SQL = f"SELECT url, scrap_date, location_city FROM {NORMALIZED_SQL}"


def location_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city from the address text."""
    return curation.with_location(_read_enriched_offers(spark, data_dir)).select(
        "url", "scrap_date", "location_city"
    )


LOCATION_REGION_SQL = f"SELECT url, scrap_date, location_region FROM {NORMALIZED_SQL}"


def location_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the region from the address text and normalize it to its Polish name."""
    return curation.with_location(_read_enriched_offers(spark, data_dir)).select(
        "url", "scrap_date", "location_region"
    )


CLASSIFY_SPECIALIZATION_SQL = (
    f"SELECT url, scrap_date, specialization_general FROM {NORMALIZED_SQL}"
)


def classify_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's job board category labels to a general job type."""
    return curation.with_job_type(_read_enriched_offers(spark, data_dir)).select(
        "url", "scrap_date", "specialization_general"
    )


CLASSIFY_BY_RULES_SQL = """
WITH texts AS (
    SELECT DISTINCT address AS url, scrap_date, field_name, field_value
    FROM (SELECT url AS address, * FROM enriched_offers)
    UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (
        job_title, company_name, salary_raw, salary_unit_raw, valid_until_raw, location, contract_type,
        work_schedule, position_level, work_mode, url, date_added_raw, offer_id))
    WHERE field_name IN (SELECT field_name FROM class_rules)
)
SELECT url, scrap_date, t.field_name, coalesce(class_name, 'unknown') AS class_name, rule_id
FROM texts t LEFT JOIN class_rules r ON r.field_name = t.field_name AND contains(lower(field_value), lower(term))
QUALIFY row_number() OVER (PARTITION BY url, scrap_date, t.field_name ORDER BY rule_rank, rule_id) = 1
"""


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify offer text by applying user-supplied rules in priority order."""
    return dictionary.classify_by_rules(
        _read_enriched_offers(spark, data_dir),
        read_table(spark, data_dir, "class_rules"),
    )


LOOKUP_TECHNOLOGIES_SQL = """
WITH offers AS (SELECT DISTINCT url, scrap_date, technologies_required AS tags FROM offer_history),
entries AS (SELECT url, scrap_date, trim(unnest(tags), ' ') AS tag, generate_subscripts(tags, 1) AS pos FROM offers),
results AS (
    SELECT url, scrap_date, coalesce(technology, tag) AS result, min(pos) AS pos,
        count(*) - count(technology) AS n_missed
    FROM entries LEFT JOIN tech_aliases ON spelling = lower(tag) WHERE tag <> '' GROUP BY ALL
)
SELECT url, scrap_date, list(result ORDER BY pos) FILTER (result IS NOT NULL) AS technologies,
    coalesce(sum(n_missed), 0)::INTEGER AS n_missed
FROM offers LEFT JOIN results USING (url, scrap_date) GROUP BY ALL
"""


def lookup_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map required technology tags to canonical names, preserving unmatched tags."""
    history = read_table(spark, data_dir, "offer_history")
    return dictionary.lookup_technologies(
        history, read_table(spark, data_dir, "tech_aliases")
    )


SKILLS_FROM_REQUIREMENTS_SQL = rf"""
WITH offers AS {CURRENT_OFFERS_SQL},
bullets AS (SELECT offer_id, lower(unnest(requirements_mandatory)) AS bullet FROM offers),
occurrences AS (
    SELECT bullet, technology, spelling, unnest(range(1, length(bullet) + 1)) AS start
    FROM (SELECT DISTINCT bullet FROM bullets) JOIN tech_aliases ON spelling <> '' AND contains(bullet, spelling)
),
mentions AS (
    SELECT DISTINCT bullet, technology FROM occurrences
    WHERE substr(bullet, start, length(spelling)) = spelling
        AND NOT regexp_matches((' ' || bullet)[start] || bullet[start + length(spelling)], '[\pL0-9+#]')
),
tagged AS (
    SELECT DISTINCT offer_id, technology, true AS is_tagged
    FROM (SELECT offer_id, trim(lower(unnest(technologies_required)), ' ') AS spelling FROM offers)
    JOIN tech_aliases USING (spelling)
)
SELECT offer_id, technology, count(*) AS n_bullets, bool_or(is_tagged IS NOT NULL) AS is_tagged
FROM bullets JOIN mentions USING (bullet) LEFT JOIN tagged USING (offer_id, technology)
GROUP BY offer_id, technology
"""


def skills_from_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract known technologies from each offer's requirements, whether or not they also appear in its tags."""
    aliases = read_table(spark, data_dir, "tech_aliases")
    return dictionary.extract_technology_mentions(
        read_current_offers(spark, data_dir), aliases
    )

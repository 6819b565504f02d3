"""Convert enriched offer text to typed columns in one pass, with no shuffles or Python UDFs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from offerlake import schemas
from offerlake.functions import classes, dates, identity, location, salary, vocabulary
from offerlake.functions.vocabulary import Rules


@dataclass(frozen=True)
class CurationVocabulary:
    """Vocabularies used during curation. Override any of them to support another job board or market."""

    contract_types: Rules = field(default_factory=lambda: vocabulary.CONTRACT_TYPES)
    work_schedules: Rules = field(default_factory=lambda: vocabulary.WORK_SCHEDULES)
    work_modes: Rules = field(default_factory=lambda: vocabulary.WORK_MODES)
    position_levels: Rules = field(default_factory=lambda: vocabulary.POSITION_LEVELS)
    position_ranks: Mapping[str, int] = field(
        default_factory=lambda: vocabulary.POSITION_RANKS
    )
    salary_periods: Rules = field(default_factory=lambda: vocabulary.SALARY_PERIODS)
    specializations: Rules = field(default_factory=lambda: vocabulary.SPECIALIZATIONS)
    region_names: Mapping[str, str] = field(
        default_factory=lambda: vocabulary.REGION_NAMES
    )
    cities: Sequence[str] = vocabulary.CITIES
    hours_per_month: float = vocabulary.HOURS_PER_MONTH


DEFAULT_VOCABULARY = CurationVocabulary()


def with_identity(offers: DataFrame) -> DataFrame:
    """Recompute ``offer_id`` from the URL and clean ``company_name``."""
    return offers.withColumns(
        {
            "offer_id": identity.offer_id("url"),
            "company_name": identity.clean_company("company_name"),
        }
    )


def with_dates(offers: DataFrame) -> DataFrame:
    """Add ``valid_until`` and ``date_added``, using each row's ``scrap_date`` as the reference date."""
    return offers.withColumns(
        {
            "valid_until": dates.expiry_date("valid_until_raw", "scrap_date"),
            "date_added": dates.posted_date("date_added_raw"),
        }
    )


def with_salary(
    offers: DataFrame, wording: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add the bounds, midpoint, type, period and monthly equivalent of the advertised salary."""
    parsed_min, parsed_max = salary.salary_range("_salary")
    period = salary.salary_period("salary_unit_raw", wording.salary_periods)
    salary_min = col("salary_min")
    salary_max = col("salary_max")
    midpoint = (salary_min + salary_max) / 2
    monthly_salary = salary.monthly_salary(
        midpoint, col("salary_period"), wording.hours_per_month
    )
    return (
        offers.withColumn("_salary", salary.clean_salary_text("salary_raw"))
        .withColumns(
            {
                "salary_min": parsed_min,
                "salary_max": parsed_max,
                "salary_period": period,
            }
        )
        .withColumns(
            {
                "salary_avg": midpoint,
                "salary_type": salary.salary_type(salary_min, salary_max),
                "salary_equiv_monthly": monthly_salary,
            }
        )
        .drop("_salary")
    )


def with_work_terms(
    offers: DataFrame, wording: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Map free-text ``contract_type``, ``work_schedule`` and ``work_mode`` to standard categories."""
    return offers.withColumns(
        {
            "contract_type": classes.contract_type(
                "contract_type", wording.contract_types
            ),
            "work_schedule": classes.work_schedule(
                "work_schedule", wording.work_schedules
            ),
            "work_mode": classes.work_mode("work_mode", wording.work_modes),
        }
    )


def with_seniority(
    offers: DataFrame, wording: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Replace the free text of ``position_level`` by a class and add its ``position_rank``."""
    level = classes.position_level("position_level", wording.position_levels)
    rank = classes.position_rank(col("position_level"), wording.position_ranks)
    return offers.withColumn("position_level", level).withColumn("position_rank", rank)


def with_location(
    offers: DataFrame, wording: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``location_city`` and ``location_region``."""
    address = col("_address")
    location_columns = {
        "location_city": location.location_city(address, wording.cities),
        "location_region": location.location_region(address, wording.region_names),
    }
    cleaned = offers.withColumn("_address", location.clean_location("location"))
    return cleaned.withColumns(location_columns).drop("_address")


def with_job_type(
    offers: DataFrame, wording: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``specialization_general``."""
    job_type = classes.specialization_general("specialization", wording.specializations)
    return offers.withColumn("specialization_general", job_type)


def normalize(
    enriched: DataFrame, wording: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Apply all normalization steps, passing other columns through unchanged."""
    return (
        enriched.transform(with_identity)
        .transform(with_dates)
        .transform(with_salary, wording)
        .transform(with_work_terms, wording)
        .transform(with_seniority, wording)
        .transform(with_location, wording)
        .transform(with_job_type, wording)
    )


def finalize_columns(offers: DataFrame) -> DataFrame:
    """Select the curated columns in schema order."""
    return offers.selectExpr(*schemas.CURATED.names)


def curate(
    enriched: DataFrame,
    run_date: date | None = None,
    wording: CurationVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return one curated row per enriched row. Supports batch and streaming DataFrames.

    Each row uses its own ``scrap_date`` unless ``run_date`` overrides it; the system clock is never used.
    """
    if run_date is not None:
        enriched = enriched.withColumn("scrap_date", lit(run_date))
    return finalize_columns(normalize(enriched, wording))

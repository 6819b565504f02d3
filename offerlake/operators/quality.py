"""Data-quality checks on curated offers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, explode, expr, when

from offerlake.functions.text import distinct_non_null
from offerlake.functions.vocabulary import PLAUSIBLE_SALARY
from offerlake.operators.skew import flag_duplicates

# SQL predicates that are true when a row fails the check. A null result counts as a pass.
CHECKS = {
    "missing_id": "coalesce(offer_id, '') = ''",
    "missing_title": "coalesce(job_title, '') = ''",
    "repeated_key": "is_repeated",
    "open_salary": "isnull(salary_min) != isnull(salary_max)",
    "reversed_salary": "salary_min > salary_max",
    "implausible_salary": "salary_equiv_monthly NOT BETWEEN {} AND {}".format(
        *PLAUSIBLE_SALARY
    ),
    "posted_in_future": "date_added > scrap_date",
    "expired_before_posted": "valid_until < date_added",
}

# Predicates for the placeholders that legacy loads used for unknown values. January 1 of the load year cannot be
# a real expiry date if the load ran after January or the offer was posted after that date.
PLACEHOLDERS = {
    "offer_id": "offer_id = ''",
    "location_city": "location_city = ''",
    "location_region": "location_region = ''",
    "valid_until": "valid_until = trunc(scrap_date, 'year') AND (month(scrap_date) > 1 OR valid_until < date_added)",
}


def with_failed_checks(
    history_df: DataFrame, checks: Mapping[str, str] = CHECKS
) -> DataFrame:
    """Add a ``failed_checks`` column listing the checks that each row fails.

    Checks may reference ``is_repeated``, which is true for rows with a duplicate ``(offer_id, scrap_date)`` key.
    """
    failed_names = array(
        *(when(expr(condition), name) for name, condition in checks.items())
    )
    flagged_df = flag_duplicates(history_df, ["offer_id", "scrap_date"], "is_repeated")
    return flagged_df.select(
        *history_df.columns, distinct_non_null(failed_names).alias("failed_checks")
    )


def summarize_check_failures(checked_df: DataFrame) -> DataFrame:
    """Return one row per ``(url, scrap_date)`` and failed check, with the stored row count as ``n_copies``."""
    failures_df = checked_df.withColumn("check_name", explode("failed_checks"))
    return failures_df.groupBy("url", "scrap_date", "check_name", "offer_id").agg(
        count("*").alias("n_copies")
    )


def has_placeholder() -> Column:
    """Return a predicate that is true if any column of a curated row contains a placeholder."""
    return expr(" OR ".join(f"({condition})" for condition in PLACEHOLDERS.values()))


def nullify_placeholders(df: DataFrame) -> DataFrame:
    """Replace placeholder values with nulls."""
    return df.withColumns(
        {
            name: expr(f"if({condition}, null, {name})")
            for name, condition in PLACEHOLDERS.items()
        }
    )

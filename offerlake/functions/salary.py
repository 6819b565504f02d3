"""Parse advertised salary amounts, types and periods. Currency and gross vs. net are ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, when

from offerlake.functions.text import extract_or_null, classify, replace_all
from offerlake.functions.vocabulary import (
    HOURS_PER_MONTH,
    PLAUSIBLE_SALARY,
    SALARY_PERIODS,
    Rules,
)

_AMOUNT_PATTERN = r"(\d+(?:\.\d+)?)"
_LOWER_BOUND_PATTERN = rf"^[^\d-]*+{_AMOUNT_PATTERN}"
_UPPER_BOUND_PATTERN = rf"^(?:[^-]*+-)?+[^\d-]*+{_AMOUNT_PATTERN}"


def clean_salary_text(text: Column | str) -> Column:
    """Normalize dashes and decimal separators in salary text, and remove the currency symbol and all whitespace."""
    normalized = replace_all(lower(text), {"–": "-", ",": ".", "zł": ""})
    return regexp_replace(normalized, r"[\s\xA0\x{202F}]", "")


def salary_range(cleaned: Column | str) -> tuple[Column, Column]:
    """Extract the first amount on each side of the first dash in cleaned text, without adjusting or reordering them.

    If there is no dash, the amount is used for both bounds. A side with no amount returns null.
    """
    return extract_or_null(cleaned, _LOWER_BOUND_PATTERN).cast(
        "double"
    ), extract_or_null(cleaned, _UPPER_BOUND_PATTERN).cast("double")


def salary_type(lower_bound: Column, upper_bound: Column) -> Column:
    """Return ``none`` if the lower bound is null, ``single`` if the bounds are equal, otherwise ``range``."""
    return (
        when(lower_bound.isNull(), "none")
        .when(lower_bound == upper_bound, "single")
        .otherwise("range")
    )


def salary_period(unit: Column | str, rules: Rules = SALARY_PERIODS) -> Column:
    """Classify the pay period as ``hour``, ``month``, ``year`` or ``unknown``."""
    return classify(unit, rules)


def monthly_salary(
    amount: Column, period: Column, hours_per_month: float = HOURS_PER_MONTH
) -> Column:
    """Convert an amount to its monthly equivalent. An unknown period is treated as monthly."""
    multiplier = when(period == "hour", hours_per_month).otherwise(1)
    months = when(period == "year", 12).otherwise(1)
    return amount * multiplier / months


def is_plausible_salary(monthly_amount: Column) -> Column:
    """Check whether a monthly salary is within ``PLAUSIBLE_SALARY``. Values outside it are treated as errors."""
    return monthly_amount.between(*PLAUSIBLE_SALARY)

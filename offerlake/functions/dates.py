"""Parse dates from the job board's free text. Missing or invalid dates return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, regexp_extract, when

from offerlake.functions.text import extract_or_null, lookup_group
from offerlake.functions.vocabulary import LETTERS, LONG_MONTHS, SHORT_MONTHS

# Day and month abbreviation, as in "(do 15 lis)" or "(to 15 Nov)".
_DEADLINE_PATTERN = rf"\(\s*(?:do|to)\s*(\d{{1,2}})\s*([{LETTERS}]{{3,}})\s*\)"


def _date_or_null(year: Column, month: Column, day: Column) -> Column:
    dash = lit("-")
    return concat(year.cast("string"), dash, month.cast("string"), dash, day).try_cast(
        "date"
    )


def expiry_date(text: Column | str, run_date: Column | str) -> Column:
    """Parse the last valid date. The text has no year, so months before the run month roll over to next year."""
    lower_text = lower(text)
    month = lookup_group(regexp_extract(lower_text, _DEADLINE_PATTERN, 2), SHORT_MONTHS)
    year = F.year(run_date) + (month < F.month(run_date)).cast("int")
    return _date_or_null(year, month, extract_or_null(lower_text, _DEADLINE_PATTERN))


def posted_date(text: Column | str) -> Column:
    """The day in a text such as "Opublikowana: 23 października 2025"."""
    month = lookup_group(
        regexp_extract(lower(text), rf"\d\s+([{LETTERS}]+)", 1), LONG_MONTHS
    )
    year = regexp_extract(text, r"\d{4}", 0)
    return _date_or_null(
        when(year >= "1000", year), month, extract_or_null(text, r"\d{1,2}", 0)
    )

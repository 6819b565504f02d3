"""Extract offer IDs and normalize company names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, trim

from offerlake.functions.text import any_of, extract_or_null
from offerlake.functions.vocabulary import (
    COMPANY_LINK_LABELS,
    LEGAL_FORMS,
    OFFER_ID_PATTERN,
)


def offer_id(url: Column | str) -> Column:
    """Return the offer ID in a URL, or null. IDs are strings because they can have leading zeros or exceed 64 bits."""
    return extract_or_null(url, OFFER_ID_PATTERN)


def clean_company(
    name: Column | str, link_labels: Sequence[str] = COMPANY_LINK_LABELS
) -> Column:
    """Remove the profile link label from a company name."""
    return trim(regexp_replace(name, any_of(link_labels), ""))


def strip_padding(text: Column | str) -> Column:
    """Trim whitespace, including non-breaking spaces, from listing card text."""
    return btrim(text, lit(" \t\n\v\f\r\N{NO-BREAK SPACE}"))


def normalize_company_name(
    name: Column | str, legal_forms: Sequence[str] = LEGAL_FORMS
) -> Column:
    """Lowercase a company name and strip at most one legal-form suffix."""
    return regexp_replace(lower(name), rf" {any_of(legal_forms)}\z", "")

"""Extract the city and region from a free-text address."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from offerlake.functions import vocabulary
from offerlake.functions.text import (
    any_of,
    extract_or_null,
    lookup_values,
    replace_all,
    normalize_whitespace,
)
from offerlake.functions.vocabulary import LETTERS

# English region words only match after the first character, so "Masovian" is treated as a city. Existing
# history tables store it as one, and reprocessing their partitions must not change an offer's city.
_REGION_PATTERN = "|".join(
    (
        rf"{any_of(vocabulary.REGION_SUFFIXES)}\z",
        f"^{any_of(vocabulary.REGION_PREFIXES)}",
        any_of(vocabulary.POLISH_REGION_WORDS),
        f".{any_of(vocabulary.ENGLISH_REGION_WORDS)}",
    )
)


def clean_location(
    text: Column | str, labels: Sequence[str] = vocabulary.LOCATION_LABELS
) -> Column:
    """Lowercase an address, remove ``labels`` and convert parenthesized text to a comma-separated part."""
    address = regexp_replace(lower(text), any_of(labels), "")
    return normalize_whitespace(replace_all(address, {"(": ",", ")": ""}))


def _last_part(cleaned_address: Column) -> Column:
    return trim(substring_index(cleaned_address, ",", -1))


def location_city(
    cleaned_address: Column, cities: Sequence[str] = vocabulary.CITIES
) -> Column:
    """Return the leftmost known city, falling back to the last part's first word unless it looks like a region."""
    first_word = extract_or_null(_last_part(cleaned_address), f"[{LETTERS}]+", 0)
    city_names = {city.lower(): string.capwords(city) for city in cities}
    known_city = lookup_values(
        regexp_extract(cleaned_address, any_of(city_names), 0), city_names
    )
    return coalesce(
        known_city, when(~first_word.rlike(_REGION_PATTERN), initcap(first_word))
    )


def location_region(
    cleaned_address: Column, region_names: Mapping[str, str] = vocabulary.REGION_NAMES
) -> Column:
    """Return the last part of a multi-part address if it has only letters and spaces, mapped to Polish if known."""
    last_part = _last_part(cleaned_address)
    is_region = cleaned_address.contains(",") & last_part.rlike(rf"^[{LETTERS} ]+\z")
    return when(is_region, coalesce(lookup_values(last_part, region_names), last_part))

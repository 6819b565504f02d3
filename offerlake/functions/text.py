"""Helper expressions shared by the normalizers."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    from_json,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    trim,
    try_element_at,
    unhex,
    when,
)

from offerlake.functions.vocabulary import UNKNOWN, Rules


def any_of(terms: Iterable[str]) -> str:
    """Build a regex that matches any of the literal ``terms``. It never matches if ``terms`` is empty."""
    return f"(?:{'|'.join(map(re.escape, terms)) or '(?!)'})"


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return nullif(text, lit(""))


def extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match of ``pattern``, or null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply the literal ``replacements`` to ``text`` in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r" \s+|[\t-\r]\s*", " "))


def constant(value: Mapping | Sequence, data_type: str) -> Column:
    """Build a constant column from a dict or list. A single JSON literal avoids one JVM call per entry."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup_values(
    key: Column, mapping: Mapping[str, str] | Mapping[str, int]
) -> Column:
    """Look up ``key`` in a small dictionary, returning null if it is missing."""
    value_type = (
        "int" if any(isinstance(value, int) for value in mapping.values()) else "string"
    )
    return try_element_at(constant(dict(mapping), f"map<string,{value_type}>"), key)


def lookup_group(key: Column, groups: Rules | Mapping[int, Sequence[str]]) -> Column:
    """Return the group containing an exact match for ``key``, or null."""
    return lookup_values(
        key, {member: group for group, members in groups.items() for member in members}
    )


def classify(text: Column | str, rules: Rules) -> Column:
    """Return the first category with a term that occurs in ``text`` (case-insensitive), or ``unknown``."""
    lower_text = lower(text)
    matches = [
        when(
            reduce(or_, (lower_text.contains(term.lower()) for term in terms)), category
        )
        for category, terms in rules.items()
        if terms
    ]
    return coalesce(*matches, lit(UNKNOWN))


def distinct_entries(array_col: Column | str) -> Column:
    """Deduplicate an array and drop nulls and empty strings, preserving order."""
    return array_except(array_col, array(lit(""), lit(None)))


def distinct_non_null(array_col: Column) -> Column:
    """Deduplicate an array and drop nulls, preserving order. Unlike ``array_compact``, this supports codegen."""
    return array_except(array_col, array(lit(None)))


def fingerprint(*columns: Column | str) -> Column:
    """Hash wide values to a 32-byte digest for equality checks. Null and empty values hash differently."""
    return unhex(sha2(to_json(struct(*columns)), 256))

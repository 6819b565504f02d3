"""Map free-text employment terms, seniority and job type to standard categories."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lower, regexp_extract, split

from offerlake.functions import vocabulary
from offerlake.functions.text import (
    any_of,
    classify,
    lookup_group,
    lookup_values,
    replace_all,
    normalize_whitespace,
)
from offerlake.functions.vocabulary import Rules

_TERM_SEPARATOR_PATTERN = " ?[,&/] ?"


def work_schedule(
    text: Column | str, rules: Rules = vocabulary.WORK_SCHEDULES
) -> Column:
    """Classify the work schedule as ``full_time``, ``part_time``, ``temporary`` or ``unknown``."""
    return classify(text, rules)


def contract_type(
    text: Column | str, rules: Rules = vocabulary.CONTRACT_TYPES
) -> Column:
    """Classify the contract type. If several match, the first in ``rules`` takes precedence."""
    return classify(text, rules)


def work_mode(text: Column | str, rules: Rules = vocabulary.WORK_MODES) -> Column:
    """Return the most flexible work mode mentioned (``remote``, ``hybrid``, then ``office``), or ``unknown``."""
    return classify(text, rules)


def position_level(
    text: Column | str, rules: Rules = vocabulary.POSITION_LEVELS
) -> Column:
    """The most senior level named, so that "młodszy specjalista" is ``mid`` under the default rules."""
    return classify(text, rules)


def position_rank(
    level: Column, ranks: Mapping[str, int] = vocabulary.POSITION_RANKS
) -> Column:
    """Return the numeric rank of a seniority level, or null for ``unknown``."""
    return lookup_values(level, ranks)


def _normalize_category_labels(labels: Column | str) -> Column:
    return normalize_whitespace(
        replace_all(lower(array_join(labels, ",")), {"[": "", "]": ""})
    )


def specialization_tokens(labels: Column | str) -> Column:
    """Split category labels into lowercase tokens, e.g. ``["AI/ML", "[QA]"]`` into ai, ml and qa."""
    return split(_normalize_category_labels(labels), _TERM_SEPARATOR_PATTERN)


def specialization_general(
    labels: Column | str, job_types: Rules = vocabulary.SPECIALIZATIONS
) -> Column:
    """Return the job type of the first recognized token in ``specialization_tokens``, or null."""
    terms_pattern = any_of(term for terms in job_types.values() for term in terms)
    token_pattern = rf"(?:^|{_TERM_SEPARATOR_PATTERN})({terms_pattern})(?:{_TERM_SEPARATOR_PATTERN}|\z)"
    return lookup_group(
        regexp_extract(_normalize_category_labels(labels), token_pattern, 1), job_types
    )

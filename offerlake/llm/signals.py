"""Language-agnostic text quality signals: raw counts and the ratios derived from them."""

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from offerlake.llm.arrays import Groups, group_values, hash_spans, mix64, rabin_karp
from offerlake.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    build_byte_mask,
    apply_text_udf,
)

REPEAT_WIDTH = 5

# Byte mask for each count. UTF-8 continuation bytes are excluded so that each character is counted once.
_BYTE_CLASSES = {
    "word_chars": ~build_byte_mask(WHITESPACE + bytes(range(0x80, 0xC0))),
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_capitals": build_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": build_byte_mask(string.digits.encode()),
    "n_stops": build_byte_mask(b".,"),
    "n_exclamations": build_byte_mask(b"!?"),
}
COUNTS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def _group_within_texts(hashes: np.ndarray, text_indices: np.ndarray) -> Groups:
    return group_values(hashes + mix64(text_indices))


def _compute_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )

    starts = words.windows(REPEAT_WIDTH)
    windows = _group_within_texts(
        rabin_karp(hashes, starts, starts + REPEAT_WIDTH), text_indices[starts]
    )
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[
        starts[windows.sizes[windows.of_value] > 1, None] + np.arange(REPEAT_WIDTH)
    ] = True

    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    next_word_indices = np.searchsorted(words.starts, newlines)
    nonblank_lines = np.flatnonzero(np.diff(next_word_indices))
    line_text_indices = text_indices[next_word_indices[nonblank_lines]]
    lines = _group_within_texts(
        hash_spans(
            words.data, newlines[nonblank_lines] + 1, newlines[nonblank_lines + 1]
        ),
        line_text_indices,
    )

    return {
        "n_words": words.counts,
        **{name: histograms @ mask for name, mask in _BYTE_CLASSES.items()},
        "n_distinct_words": count_per_text(
            text_indices[_group_within_texts(hashes, text_indices).examples]
        ),
        "n_repeat_words": count_per_text(text_indices[is_repeat]),
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(line_text_indices)
        - count_per_text(line_text_indices[lines.examples]),
    }


def text_counts() -> Column:
    """Return a struct of ``COUNTS`` for the ``text`` column. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace. Blank lines are ignored, and a line is a duplicate if it equals an earlier
    line. A word counts as repeated if it is part of a 5-gram that occurs more than once in the text.
    """
    return apply_text_udf(
        _compute_counts, ", ".join(f"{name}: long" for name in COUNTS)
    )


def text_shares(counts: Column) -> dict[str, Column]:
    """Return length-normalized ratios of ``text_counts``. All ratios are 0 for a text without words."""
    ratios = {
        "word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stops_per_word": ("n_stops", "n_words"),
        "exclamations_per_word": ("n_exclamations", "n_words"),
        "lines_per_word": ("n_lines", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
    }
    return {
        name: counts[num] / greatest(counts[denom], lit(1))
        for name, (num, denom) in ratios.items()
    }

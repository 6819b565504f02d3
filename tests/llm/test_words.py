"""Test the array helpers shared by all corpus operators."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from offerlake.llm.arrays import mix64, rabin_karp
from offerlake.llm.words import TokenizedTexts, chunks

TEXTS = st.lists(
    st.text("ab\x00é \n\t", max_size=40).map(str.encode), min_size=1, max_size=6
)


@given(TEXTS)
def test_splits_on_whitespace_and_hashes_match_only_for_equal_words(texts):
    tokenized = TokenizedTexts(texts)
    words = [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert words == [word for text in texts for word in text.split()]
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words))
        == len(set(tokenized.hashes()))
        == len(set(zip(words, tokenized.hashes())))
    )


def test_long_word_hashes_depend_on_order_and_suffix():
    a, b, c = b"a" * 8, b"b" * 8, b"c" * 8
    assert (
        len(
            set(
                TokenizedTexts(
                    [
                        a + b + c,
                        a + c + b,
                        b + a + c,
                        a + b + c + b"\0",
                        a * 999 + b,
                        a * 999 + c,
                    ]
                ).hashes()
            )
        )
        == 6
    )


@given(st.lists(st.integers(0, 1), min_size=4, max_size=60))
def test_rolling_hashes_match_only_for_equal_windows(symbols):
    starts = np.arange(len(symbols) - 3)
    hashes = rabin_karp(mix64(np.array(symbols)), starts, starts + 4)
    windows = [tuple(symbols[start : start + 4]) for start in starts]
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_spans_merge_within_a_text_but_not_across_texts():
    n_removed, spans, texts = TokenizedTexts([b"a b  c d\ne f", b"", b"g h"]).remove(
        np.array([5, 2, 1, 6]), np.array([6, 4, 2, 7])
    )
    assert n_removed.tolist() == [4, 0, 1]
    assert [
        [tuple(span.values()) for span in text_spans]
        for text_spans in spans.to_pylist()
    ] == [[(1, 4), (5, 6)], [], [(0, 1)]]
    assert texts.to_pylist() == [b"a \ne ", b"", b"h"]


def test_chunks_respect_byte_and_row_limits():
    assert [
        len(chunk)
        for chunk in chunks([b"x" * (3 << 20), b"x" * (1 << 20), b"x" * (1 << 20), b""])
    ] == [1, 2, 1]
    assert max(map(len, chunks([b""] * 10_000))) == 2048

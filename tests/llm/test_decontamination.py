"""Test the FM-index against a linear scan, and decontamination against brute-force n-gram matching."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm.decontamination import find_contamination
from offerlake.llm.fm_index import FMIndex, suffix_array
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    make_docs,
    generate_prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200),
    st.integers(1, 6),
    st.integers(1, 20),
)
def test_fm_index_locates_all_occurrences(symbols, width, sample_rate):
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FMIndex(np.array(symbols), sample_rate)
    query_symbols = np.array(symbols[:12] + symbols[::-1][:12])
    starts = np.arange(max(len(query_symbols) - width + 1, 0))
    for start, first_row, n_rows in zip(
        starts, *index.search(query_symbols, starts, starts + width)
    ):
        pattern = tuple(query_symbols[start : start + width])
        expected = [
            pos
            for pos, ngram in enumerate(plain.windows(symbols, width))
            if ngram == pattern
        ]
        assert sorted(index.locate(first_row + np.arange(n_rows))) == expected


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"),
    [(1 << 20, 1 << 20), (3000, 600)],
    ids=["at once", "in blocks"],
)
def test_contamination_matches_brute_force_reference(spark, shard_bytes, block_bytes):
    first = generate_prose("first", 30)
    second = generate_prose("second", 25)
    items = [
        (2, first),
        (10, second),
        (11, second),
        (10, second),
        (3, "ÉCOLE É"),
        (4, "again again"),
        (5, None),
    ]
    items += [(6, "?!"), (None, "same line"), (7, "Żółć École")]
    nine_words = " ".join(first.split()[:9])
    texts = [
        f"x {first.upper()} y",
        f"{first} {second}".replace(" ", " -- "),
        nine_words,
        f"{nine_words} z {second}",
    ]
    docs = make_docs(texts) + EDGE_CASE_DOCS
    expected = Counter()
    for doc, (hit_positions, item_ids) in zip(
        docs, plain.contamination([doc["text"] for doc in docs], items, 10)
    ):
        words = plain.alphanumeric_words(doc["text"])
        clean_words = tuple(
            word for pos, word in enumerate(words) if pos not in hit_positions
        )
        expected[
            doc["doc_id"],
            doc["text"],
            len(words),
            len(hit_positions),
            frozenset(hit_positions),
            clean_words,
            *sorted(item_ids),
        ] += 1

    benchmark_df = with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    actual = Counter()
    docs_df = with_conflicting_columns(create_docs_df(spark, docs), "spans", "item_ids")
    for row in find_contamination(
        docs_df, benchmark_df, shard_bytes=shard_bytes, block_bytes=block_bytes
    ).collect():
        assert row._findings == row["a.b"] == "mine"
        assert row.n_hit or row.clean_text == (row.text or "")
        hit_positions = frozenset(
            pos for start, end in row.spans for pos in range(start, end)
        )
        clean_words = tuple(plain.alphanumeric_words(row.clean_text))
        actual[
            row.doc_id,
            row.text,
            row.n_words,
            row.n_hit,
            hit_positions,
            clean_words,
            *row.item_ids,
        ] += 1
    assert actual == expected


def test_supports_string_item_ids(spark):
    benchmark_df = spark.createDataFrame(
        [("quiz/2", "a b"), ("quiz/10", "b c"), (None, "d")],
        "item_id string, text string",
    )
    rows = (
        find_contamination(
            create_docs_df(spark, make_docs(["a b c d e", "e"])), benchmark_df
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_hit, row.item_ids) for row in rows] == [
        (4, ["quiz/10", "quiz/2"]),
        (0, []),
    ]


def test_handles_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert find_contamination(create_docs_df(spark, []), benchmark_df).collect() == []
    [row] = find_contamination(
        create_docs_df(spark, make_docs(["a b"])), benchmark_df.limit(0)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])

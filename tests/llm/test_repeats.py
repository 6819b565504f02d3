"""Test substring deduplication against a brute-force count of all word n-grams."""

from collections import Counter

import pytest

from offerlake.llm.exchange import ShardingConfig
from offerlake.llm.repeats import remove_repeats
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    make_docs,
    generate_prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        (35, ShardingConfig(1 << 20)),
        (3, ShardingConfig(5000)),
        (3, ShardingConfig(5000, 8)),
    ],
)
def test_removes_only_words_in_repeated_ngrams(spark, width, sharding):
    passage = generate_prose("passage", 60)
    texts_with_passage = [
        f"{generate_prose(n, 40)} {passage if n % 2 else '\t'.join(passage.split())} {generate_prose(-n, n)}"
        for n in range(1, 30)
    ]
    short_passage = " ".join(generate_prose("short", 34).split())
    docs = (
        make_docs([*texts_with_passage, f"a {short_passage} b", f"c {short_passage} d"])
        + EDGE_CASE_DOCS
    )
    ngram_counts = Counter(
        ngram
        for doc in docs
        for ngram in plain.windows(plain.words(doc["text"]), width)
    )
    expected = Counter()
    for doc in docs:
        words = plain.words(doc["text"])
        removed_positions = plain.find_repeated_positions(words, width, ngram_counts)
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[
            doc["doc_id"],
            len(words),
            len(removed_positions),
            frozenset(removed_positions),
            remaining_words,
        ] += 1

    actual = Counter()
    for row in remove_repeats(
        with_conflicting_columns(create_docs_df(spark, docs), "spans"), width, sharding
    ).collect():
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(row.spans, row.spans[1:])
        )
        removed_positions = frozenset(
            i for start, end in row.spans for i in range(start, end)
        )
        actual[
            row.doc_id,
            row.n_words,
            row.n_removed,
            removed_positions,
            tuple(plain.words(row.text)),
        ] += 1
    assert actual == expected


def test_ngrams_do_not_cross_document_boundaries(spark):
    deduplicated_df = remove_repeats(
        create_docs_df(spark, make_docs(["a b", "c d", " a  b c\nd ", None])), width=3
    )
    assert sorted(row.text for row in deduplicated_df.collect()) == [
        "",
        " a  b c\nd ",
        "a b",
        "c d",
    ]


@pytest.mark.parametrize("texts", [[], ["too short", None]])
@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(40, 2)], ids=["direct", "relayed"]
)
def test_handles_corpus_without_ngrams(spark, texts, sharding):
    deduplicated_df = remove_repeats(
        create_docs_df(spark, make_docs(texts)), sharding=sharding
    )
    assert [row.n_removed for row in deduplicated_df.collect()] == [0] * len(texts)

"""Test ProbMinHash against exact probability Jaccard similarity, and clustering against an all-pairs comparison."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm import near_duplicates
from offerlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from offerlake.llm.probminhash import Shingles
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    make_doc,
    replace_random_words,
    create_docs_df,
    make_docs,
    generate_prose,
    with_conflicting_columns,
)

TEXTS = st.lists(st.sampled_from("aAb"), max_size=60).map(" ".join)


@settings(deadline=None, max_examples=40, derandomize=True)
@given(TEXTS, TEXTS)
def test_similarity_is_exact_and_signatures_estimate_it(text_a, text_b):
    expected = plain.probability_jaccard(
        plain.shingle_weights(text_a), plain.shingle_weights(text_b)
    )
    shingles = Shingles([text_a.encode(), text_b.encode()], 5)
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert np.equal(*shingles.signatures(4000)).mean() == pytest.approx(
        expected, abs=0.035
    )


def test_signatures_are_weighted_and_independent_of_batching():
    texts = [b"a b", b"a " * 1000 + b"b", generate_prose(0, 20_000).encode()]
    batch_signatures = Shingles(texts, 1).signatures(2000)
    assert (batch_signatures[0] == batch_signatures[1]).mean() == pytest.approx(
        0.5 + 1 / (2 + np.log(1000)), abs=0.04
    )
    assert all(
        (Shingles([text], 1).signatures(2000)[0] == signature).all()
        for text, signature in zip(texts, batch_signatures)
    )


def make_transitive_duplicates() -> list[str]:
    """Build near-duplicate groups with edges that comparing only against each bucket's first member would miss."""
    template = generate_prose("template", 300)
    passage = generate_prose("passage", 150)
    long_text = generate_prose("sliding", 500).split(" ")
    words = [f"w{n}" for n in range(104)]
    return [
        *(replace_random_words(template, n, n % 10) for n in range(40)),
        *accumulate(
            range(15),
            lambda text, step: replace_random_words(text, step, 4),
            initial=generate_prose("drifting", 300),
        ),
        *(f"{passage} {generate_prose(n, 5 + 3 * n)}" for n in range(30)),
        *(
            " ".join(long_text[start : start + 200])
            for start in (0, 20, 40, 65, 85, 110, 135, 150, 175, 195)
        ),
        *(" ".join(words[:n_words]) for n_words in (104, 84, 67)),
        "Two Words",
        "two\nwords",
    ]


def test_local_merge_matches_reference_clusters():
    texts = [
        *make_transitive_duplicates(),
        "a b c d e " * 40 + "f",
        "a b c d e " * 30,
        "a b c d e a b c d",
    ]
    cluster_ids = Shingles([text.encode() for text in texts], 5).merge_classes(
        np.arange(len(texts)), 0.8
    )
    assert [
        set(np.flatnonzero(cluster_ids == cluster_id)) for cluster_id in cluster_ids
    ] == plain.find_duplicate_clusters(texts)


@pytest.mark.parametrize(
    ("block_bytes", "is_shuffled"),
    [(1 << 20, True), (2500, False)],
    ids=["shuffled", "tiny blocks"],
)
def test_clusters_are_connected_components_of_similar_pairs(
    spark, request, block_bytes, is_shuffled
):
    if is_shuffled:
        request.getfixturevalue("nothing_is_small")
    docs = (
        make_docs(make_transitive_duplicates())
        + EDGE_CASE_DOCS
        + [make_doc(None, "one"), make_doc(None, generate_prose("twice", 80))]
    )
    expected = Counter()
    for row, members in zip(
        docs, plain.find_duplicate_clusters([row["text"] for row in docs])
    ):
        doc_ids = {docs[member]["doc_id"] for member in members} - {None}
        expected[row["doc_id"], min(doc_ids, default=None), len(members)] += 1
    clusters_df = near_duplicate_classes(
        with_conflicting_columns(create_docs_df(spark, docs), "bands", "fingerprint"),
        block_bytes=block_bytes,
    )
    assert collect_multiset(clusters_df, "doc_id", "class_id", "class_size") == expected


def test_large_groups_are_split_with_bounded_verifications_per_text(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)
    original_verify = near_duplicates._verify
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda config, tile: n_compared.add(len(tile)) or original_verify(config, tile),
    )
    passage = generate_prose("passage", 200)
    templates = [f"{passage} {generate_prose(seed, 60)}" for seed in ("one", "other")]
    texts = [replace_random_words(templates[n % 2], n, 1) for n in range(1000)] + [
        f"{passage} {generate_prose(n, 40)}" for n in range(1000)
    ]
    cluster_sizes = collect_multiset(
        near_duplicate_classes(
            create_docs_df(spark, make_docs(texts)), block_bytes=20_000
        ),
        "class_size",
    )
    assert cluster_sizes == {(500,): 1000, (1,): 1000}
    assert 998 <= n_compared.value < 10 * len(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_prose("copied", 200)
    docs = [
        make_doc(7, text),
        make_doc(3, replace_random_words(text, 0, 1), "de"),
        make_doc(3, replace_random_words(text, 0, 1), "de"),
        make_doc(None, text),
    ]
    docs += [
        make_doc(None, "alone"),
        make_doc(None, "alone"),
        make_doc(8, None),
        make_doc(9, ""),
        make_doc(3, "same id, other text"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, docs))
    )
    expected = [(*docs[i].values(), "mine") for i in (1, 4, 6, 8)]
    assert collect_multiset(deduplicated_df, *docs[0], "_row") == Counter(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_classes(create_docs_df(spark, [])).collect() == []

"""Test the quality rules and the pairwise classifier on synthetic prose and low-quality text."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from offerlake.llm import quality_ranking
from offerlake.llm.quality_rules import OutlierRule, apply_rules, fit_thresholds
from offerlake.llm.quantiles import estimate_quantiles, build_sketch
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    make_doc,
    create_docs_df,
    make_docs,
    generate_prose,
    with_conflicting_columns,
)

LONG_SYLLABLES = "kaupunki talossa järvellä metsään kirjoitt".split()
LABEL_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed: int) -> str:
    words = generate_prose(seed, 100).split()
    return [
        " | ".join(words),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        "buy now " * 50,
    ][seed % 4]


def test_base_counts_and_rule_results_for_edge_cases(spark, either_route):
    text_at_repeat_limit = "a b c d e a b c d e " + " ".join(f"w{n}" for n in range(40))
    docs = EDGE_CASE_DOCS + make_docs(
        [
            text_at_repeat_limit,
            text_at_repeat_limit.rpartition(" ")[0],
            generate_prose(1, 9),
            generate_prose(1, 10),
        ]
    )
    result_df = apply_rules(
        with_conflicting_columns(create_docs_df(spark, docs), "fences", "level")
    )
    expected = Counter()
    for row in docs:
        n_words, *_, n_repeats = counts = plain.base_counts(row["text"])
        expected[
            *row.values(),
            *counts,
            n_words < 10 or 5 * n_repeats > n_words,
            "mine",
            "mine",
        ] += 1
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert (
        collect_multiset(
            result_df, *docs[0], *count_columns, "base_failed", "fences", "_salt"
        )
        == expected
    )
    assert result_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_quantile_sketches_are_accurate_and_merge_exactly(spark):
    values_df = spark.range(20_000).selectExpr(
        "id % 2 AS half", "id % 14 AS part", "floor(id / 500) * exp(id % 9) AS value"
    )
    direct, merged = (
        sorted(
            estimate_quantiles(
                build_sketch(values_df, keys, col("value")), ["half"], [0.01, 0.25, 1]
            ).collect()
        )
        for keys in (["half"], ["half", "part"])
    )
    assert direct == merged
    exact = np.quantile(
        values_df.where("half = 0").toArrow()["value"],
        [0.01, 0.25, 1],
        method="inverted_cdf",
    )
    assert tuple(direct[0]) == (0, 10_000, pytest.approx(exact.tolist(), rel=0.004))


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    def generate_tabular_text(seed: int) -> str:
        return generate_prose(seed, 100).replace(", ", " | ").replace(". ", " | ")

    docs = [make_doc(n, generate_prose(n, 100)) for n in range(900)] + [
        make_doc(1000 + n, generate_low_quality_text(n)) for n in range(60)
    ]
    docs += [
        make_doc(2000 + n, generate_prose(n, 100, LONG_SYLLABLES), "fi")
        for n in range(110)
    ]
    docs += [
        make_doc(3000 + n, generate_tabular_text(n), "en", None) for n in range(110)
    ]
    long_words = generate_prose(0, 100, LONG_SYLLABLES)
    docs += [
        make_doc(4000, long_words, "fi", "tiny"),
        make_doc(4001, long_words, "en", "tiny"),
        make_doc(4002, long_words, None),
    ]
    docs += [make_doc(4003, generate_tabular_text(3))]
    rejected = dict(
        apply_rules(create_docs_df(spark, docs))
        .where("NOT kept")
        .select("doc_id", "failed_rules")
        .collect()
    )
    assert rejected.keys() == {*range(1000, 1060), 4001, 4002, 4003}
    assert (rejected[4001], rejected[4003]) == (["word_length"], ["symbols_per_word"])


def test_outlier_bounds_use_iqr_and_are_inclusive(spark):
    def make_text(word_length: int) -> str:
        return " ".join(letter * word_length for letter in "abcdefghijkl")

    thresholds_df = fit_thresholds(
        create_docs_df(spark, make_docs(map(make_text, [4, 4, 5, 6, 6]))),
        [OutlierRule("word_length", 0, 1)],
        1,
    )
    assert tuple(thresholds_df.first().fences.word_length) == (2, 8)
    docs = make_docs(map(make_text, [1, 2, 8, 9])) + [
        make_doc(4, make_text(9), "unfitted")
    ]
    assert collect_multiset(
        apply_rules(create_docs_df(spark, docs), thresholds_df).where("kept"), "doc_id"
    ) == Counter([(1,), (2,), (4,)])


def test_preference_pairs_cover_all_labeled_docs_and_scale_linearly(
    spark, either_route
):
    labels_df = spark.range(2000).selectExpr(
        "id AS doc_id", "int(id % 50 != 0) AS label"
    )
    pairs = quality_ranking.preference_pairs(labels_df).collect()
    assert all(winner % 50 and not loser % 50 for winner, loser in pairs)
    assert {doc_id for pair in pairs for doc_id in pair} == set(range(2000))
    assert len(pairs) <= quality_ranking.PAIRS_PER_DOC * 2000


def test_weights_are_recovered_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -1.0, 0.0])
    features, (a, b) = rng.normal(size=(300, 3)), rng.integers(300, size=(2, 6000))
    a_wins = rng.random(len(a)) < 1 / (
        1 + np.exp((features[b] - features[a]) @ true_weights)
    )
    pairs_df = spark.createDataFrame(
        np.where(a_wins, [a, b], [b, a]).T.tolist(), "winner long, loser long"
    )
    features_df = spark.createDataFrame(
        enumerate(features.tolist()), "doc_id long, features array<double>"
    )
    assert quality_ranking.fit_weights(features_df, pairs_df) == pytest.approx(
        true_weights, abs=0.15
    )


def test_classifier_generalizes_to_unlabeled_documents(spark):
    docs = (
        make_docs(
            (
                generate_low_quality_text(n // 5)
                if n % 5 == 0
                else generate_prose(n, 20 + n)
            )
            for n in range(400)
        )
        + EDGE_CASE_DOCS
    )
    labels = [(n, int(n % 5 != 0)) for n in range(200)] + [
        (None, 1),
        (200, None),
        (1, 1),
        (77_777, 0),
    ]
    scored_rows = quality_ranking.classify_quality(
        with_conflicting_columns(create_docs_df(spark, docs), "features", "label"),
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA), "lot"),
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row["doc_id"] for row in docs
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (9001, 9002)}) == 1
    assert (
        sum(
            row.predicted == (row.doc_id % 5 != 0)
            for row in scored_rows
            if row.doc_id in range(200, 400)
        )
        >= 196
    )


def test_classifier_rejects_requested_fraction_of_corpus(spark):
    docs_df = create_docs_df(
        spark,
        make_docs(
            generate_low_quality_text(n) if n < 20 else generate_prose(n, 50 + n)
            for n in range(200)
        ),
    )
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") >= 20).cast("int").alias("label")
    )
    scored_df = quality_ranking.classify_quality(docs_df, labels_df, reject_share=0.4)
    assert scored_df.where("predicted = 0").count() == pytest.approx(80, abs=1)


def test_handles_empty_input_and_single_class_labels(spark):
    labels_df = spark.createDataFrame([(0, 1)], LABEL_SCHEMA)
    assert apply_rules(create_docs_df(spark, [])).collect() == []
    assert (
        quality_ranking.classify_quality(create_docs_df(spark, []), labels_df).collect()
        == []
    )
    scored_df = quality_ranking.classify_quality(
        create_docs_df(spark, make_docs(["a", None])), labels_df
    )
    assert collect_multiset(scored_df, "score", "predicted") == {(0.5, 1): 2}

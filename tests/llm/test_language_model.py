"""Test language model counts against an in-memory reference, and scores against probability invariants."""

import math
import pickle
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from offerlake.llm.arrays import mix64, argsort_hashes
from offerlake.llm.exchange import ShardingConfig
from offerlake.llm.language_model import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from offerlake.llm.maxent import (
    WIDTH,
    MaxentModel,
    Tokens,
    WordClasses,
    history_features,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    make_docs,
    with_conflicting_columns,
)


def counting(seed: int, n_words: int = 120) -> str:
    """Generate text from two interleaved counters, so each word is determined by the word two positions back."""
    odd, even = Random(seed).sample(range(150), 2)
    return " ".join(
        f"w{(odd + step) % 150} w{(even + step) % 150}" for step in range(n_words // 2)
    )


TRAINING_DOCS = make_docs(map(counting, range(600))) + EDGE_CASE_DOCS


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(create_docs_df(spark, TRAINING_DOCS), "key", "count"),
        hash_bits=13,
    )


def tokens(text: str | None) -> list:
    return [*plain.words(plain.lower(text)), None]


def test_counts_and_base_scores_are_exact(spark, model):
    counts = Counter(token for doc in TRAINING_DOCS for token in tokens(doc["text"]))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    docs = make_docs(["W1 never-seen w2"]) + EDGE_CASE_DOCS
    expected = []
    for doc in docs:
        token_counts = [counts[token] for token in tokens(doc["text"])]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                str(doc["doc_id"]),
                len(token_counts),
                np.count_nonzero(token_counts),
                base_score,
            )
        )
    rows = score_texts(
        with_conflicting_columns(create_docs_df(spark, docs)),
        model,
        ShardingConfig(20_000),
    ).collect()
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in rows
    )
    assert actual == [
        (*exact_fields, pytest.approx(base_score))
        for *exact_fields, base_score in sorted(expected)
    ]
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("history", ["", "w3 w70 w4", "never seen"])
def test_next_word_probabilities_sum_to_one(model, history):
    slot_by_key = dict(model.vocabulary.select("key", "slot").collect())
    context = Tokens([history.encode()])
    slots = np.array([0, *slot_by_key.values()])
    features = history_features(
        np.array([slot_by_key.get(key, 0) for key in context.keys]), context.counts
    )
    scores = model.maxent.log10_probabilities(
        features[:, -1:].repeat(len(slots), axis=1), slots
    )
    assert (10**scores).sum() == pytest.approx(1, abs=1e-4)


def test_skip_gram_features_predict_held_out_text(spark, model):
    original = counting(10_000, 400)
    shuffled = " ".join(Random(0).sample(original.split(), 400))
    original_row, shuffled_row = sorted(
        score_texts(
            create_docs_df(spark, make_docs([original, shuffled])), model
        ).collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > 0.8 * original_row.base_score
    assert shuffled_row.score < 0.9 * shuffled_row.base_score


def test_context_distinguishes_equally_frequent_words_in_large_vocabulary(
    spark, nothing_is_small
):
    # Synthetic phrases over 20,000 equally frequent words; each word appears in exactly one phrase.
    phrases = [[f"w{10 * phrase + i}" for i in range(10)] for phrase in range(2000)]
    forward_texts = [" ".join(words) for words in phrases]
    reversed_texts = [" ".join(words[::-1]) for words in phrases]
    trained_model = train_language_model(
        create_docs_df(spark, make_docs(forward_texts * 20))
    )
    assert [
        row.slot for row in trained_model.vocabulary.orderBy("count", "key").collect()
    ] == list(range(1, 20_002))
    rows = sorted(
        score_texts(
            create_docs_df(spark, make_docs(forward_texts + reversed_texts)),
            trained_model,
        ).collect()
    )
    forward_scores, reversed_scores = np.split(np.array([row.score for row in rows]), 2)
    assert (forward_scores - reversed_scores).min() > 3


@pytest.mark.parametrize(
    "by_count",
    [{}, {3: 63}, {1: 4097, 2: 64, 900: 1}, {1: 300_000, 7: 5000, 10**9: 70}],
)
def test_each_word_has_add_one_prior_and_distinct_learnable_score(by_count):
    classes = WordClasses(by_count)
    counts = np.repeat([0, *by_count], [1, *by_count.values()])
    slots = np.arange(len(counts))
    features = history_features(slots, np.ones_like(slots))
    weights = np.zeros((1 << 12, WIDTH), np.float32)
    assert (classes.counts(slots) == counts).all()
    untrained_scores = MaxentModel(classes, weights).log10_probabilities(
        features, slots
    )
    np.testing.assert_allclose(
        untrained_scores, np.log10((counts + 1) / (counts + 1).sum()), atol=1e-5
    )
    weights = np.random.default_rng(0).random(weights.shape, np.float32)
    scores = MaxentModel(classes, weights).log10_probabilities(features, slots)
    assert (10**scores).sum() == pytest.approx(1, abs=1e-4)
    assert len(np.unique(scores)) > 0.999 * len(slots)


def test_scores_batch_in_cache_sized_chunks():
    slots = np.random.default_rng(0).integers(1, 300_000, 2000)
    weights = np.random.default_rng(1).random((1 << 12, WIDTH), np.float32)
    maxent = MaxentModel(WordClasses({1: 300_000}), weights)
    features = history_features(slots, np.array([2000]))
    unbatched_scores = [
        maxent.log10_probabilities(features[:, [i]], slots[[i]])[0]
        for i in range(len(slots))
    ]
    tracemalloc.start()
    scores = maxent.log10_probabilities(features, slots)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(scores, unbatched_scores, rtol=1e-6)
    assert peak_bytes < 2 << 20


def test_softmax_over_few_words_computes_fewer_logits(monkeypatch):
    slots = np.arange(1, 257)
    logit_sizes = []
    original_exp = np.exp
    maxent = MaxentModel(WordClasses({1: 256}), np.zeros((1 << 8, WIDTH), np.float32))
    monkeypatch.setattr(
        np,
        "exp",
        lambda logits, out: logit_sizes.append(logits.size)
        or original_exp(logits, out=out),
    )
    scores = maxent.log10_probabilities(history_features(slots, np.array([256])), slots)
    np.testing.assert_allclose(scores, math.log10(2 / 513), atol=1e-5)
    assert sum(logit_sizes) == len(slots) * (WIDTH + 8)


def test_weights_are_cache_line_aligned_after_pickle_and_copy():
    for hash_bits in range(8, 18):
        maxent = MaxentModel(
            WordClasses({1: 9}), np.ones((1 << hash_bits, WIDTH), np.float32)
        )
        for clone in (pickle.loads(pickle.dumps(maxent)), maxent.copy()):
            assert clone.weights.ctypes.data % 64 == 0
            assert (clone.weights == 1).all() and not np.shares_memory(
                clone.weights, maxent.weights
            )


@pytest.mark.parametrize("hash_bits", [8, 16, 20])
def test_batch_update_matches_sequential_gradient_accumulation(hash_bits):
    classes = WordClasses({count: 200_000 // count**2 for count in range(1, 440)})
    rng = np.random.default_rng(0)
    slots = classes.n_slots - (classes.n_slots ** rng.random(1500)).astype(int)
    features = history_features(slots, np.full(300, 5))
    initial_weights = rng.random(WIDTH, np.float32)
    maxent = MaxentModel(classes, np.tile(initial_weights, (1 << hash_bits, 1)))
    maxent.learn(features, slots, 0.1, update_counts := np.zeros(1 << hash_bits, int))

    token_indices, nodes, outcomes = classes.paths(slots)
    weight_rows = mix64(features[:, token_indices] + mix64(nodes)) % (1 << hash_bits)
    gradients = Counter()
    expected_counts = Counter()
    for rows, prior, outcome in zip(
        weight_rows.T.tolist(), classes.priors[classes.prior_rows(nodes)], outcomes
    ):
        odds = prior * np.exp(len(rows) * initial_weights.astype(float))
        for row in rows:
            gradients[row] += (
                (np.arange(WIDTH) == outcome) - odds / odds.sum()
            ) / np.sqrt(np.where(prior, prior, 1))
            expected_counts[row] += 1
    expected_weights = [
        initial_weights + 0.1 / math.sqrt(64 + expected_counts[row]) * gradients[row]
        for row in gradients
    ]
    np.testing.assert_allclose(
        maxent.weights[list(gradients)], expected_weights, atol=1e-5
    )
    assert {
        row: update_counts[row] for row in np.flatnonzero(update_counts)
    } == expected_counts
    assert set(np.flatnonzero((maxent.weights != initial_weights).any(axis=1))) <= set(
        gradients
    )


def test_batched_features_match_per_text_features():
    lengths = np.array([1, 8190, 2, 5000, 3, 7000])
    slots = np.random.default_rng(0).integers(0, 99, lengths.sum())
    per_text_features = [
        history_features(text, np.array([len(text)]))
        for text in np.split(slots, np.cumsum(lengths)[:-1])
    ]
    assert (history_features(slots, lengths) == np.hstack(per_text_features)).all()


@pytest.mark.parametrize("spread", [1, 50, 1 << 63])
def test_sorts_hashes_that_differ_only_in_low_bits(spread):
    hashes = np.tile(np.random.default_rng(0).integers(-spread, spread, 300), 3)
    assert (argsort_hashes(hashes) == np.argsort(hashes, kind="stable")).all()


def test_tree_aggregation_matches_flat_weight_averaging(spark, nothing_is_small):
    docs_df = create_docs_df(spark, TRAINING_DOCS[:200]).repartition(7, "doc_id")
    train_kwargs = dict(n_rounds=1, trainer_bytes=20_000)
    flat_weights, tree_weights = (
        train_language_model(docs_df, 10, fan_in=n, **train_kwargs).maxent.weights
        for n in (100, 2)
    )
    assert np.abs(flat_weights).max() > 0.05
    np.testing.assert_allclose(tree_weights, flat_weights, atol=1e-3)


def test_save_preserves_scores_and_rejects_overwrite(spark, model, tmp_path):
    model.save(str(tmp_path))
    docs_df = create_docs_df(spark, make_docs([counting(10_001), "never seen", None]))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    assert sorted(score_texts(docs_df, loaded_model).collect()) == sorted(
        score_texts(docs_df, model).collect()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(str(tmp_path))


def test_handles_empty_tables(spark, model):
    assert score_texts(create_docs_df(spark, []), model).collect() == []
    [row] = score_texts(
        create_docs_df(spark, make_docs(["a b"])),
        train_language_model(create_docs_df(spark, []), hash_bits=8),
    ).collect()
    assert tuple(row) == (0, 3, 0, 0, pytest.approx(0))

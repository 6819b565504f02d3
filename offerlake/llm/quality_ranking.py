"""A quality classifier trained on pairwise preferences (Bradley and Terry, Biometrika 1952).

A text's strength is a linear function of its features, and the probability that it is preferred to another text is
the sigmoid of their strength difference. Preferences identify strengths only up to an additive constant, so the
decision threshold is set at a quantile of the strengths in the corpus.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    min_by,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from offerlake.llm.signals import text_counts, text_shares
from offerlake.operators.skew import broadcast_if_small, lookup_join, salt
from offerlake.sources.scratch import materialize, materialize_with_count

PAIRS_PER_DOC = 4
_PAIRS_PER_BUCKET = 4
_N_QUANTILES = 1000


def _features(counts: Column) -> list[Column]:
    """Build ratio and length features. Each ratio uses two scales so the model can capture nonlinear effects."""
    ratios = text_shares(counts).values()
    n_words = counts["n_words"]
    return [
        *map(log1p, ratios),
        *(log1p(sqrt(ratio)) for ratio in ratios),
        log1p(n_words),
        1 / (1 + n_words),
    ]


def describe(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features``, computed from materialized counts that depend only on the text."""
    counts_df = materialize(docs.select("doc_id", text_counts().alias("counts")))
    return counts_df.select(
        "doc_id", array(*_features(col("counts"))).alias("features")
    )


def preference_pairs(
    labels: DataFrame, pairs_per_doc: int = PAIRS_PER_DOC
) -> DataFrame:
    """Sample about ``pairs_per_doc`` ``(winner, loser)`` id pairs per document, with labels 1 and 0 respectively.

    In each sampling round, documents are hashed into buckets containing a few minority-class documents and paired
    with their bucket's lowest-hash document of the opposite label. The number of pairs is therefore linear rather
    than quadratic in the number of labels.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select(
        "doc_id", "label"
    )
    n_minority = min(
        labels.agg(count_if(col("label") == 0), count_if(col("label") == 1)).collect()[
            0
        ]
    )
    bucketed = labels.withColumn(
        "turn", explode(sequence(lit(1), lit(pairs_per_doc)))
    ).withColumn(
        "lot", salt(["turn", "doc_id"], max(1, ceil(n_minority / _PAIRS_PER_BUCKET)))
    )
    counterparts = bucketed.groupBy(
        "turn", "lot", (1 - col("label")).alias("label")
    ).agg(min_by("doc_id", xxhash64("doc_id", "turn")).alias("rival"))
    return lookup_join(
        bucketed,
        counterparts,
        ["turn", "lot", "label"],
        spread_by=["doc_id"],
        how="inner",
    ).selectExpr(
        "if(label = 1, doc_id, rival) AS winner",
        "if(label = 1, rival, doc_id) AS loser",
    )


def fit_weights(
    features_df: DataFrame, pairs: DataFrame, regularization: float = 1e-3
) -> list[float]:
    """Fit weights that minimize logistic loss on the feature differences of ``(winner, loser)`` pairs.

    Pairs that reference an unknown document are ignored. If no pairs remain, all weights are 0.
    """
    for side, other_side in (("winner", "loser"), ("loser", "winner")):
        pairs = lookup_join(
            pairs,
            features_df.toDF(side, f"{side}_features"),
            [side],
            spread_by=[other_side],
            how="inner",
        )
    feature_diffs, n_pairs = materialize_with_count(
        pairs.select(
            zip_with("winner_features", "loser_features", lambda a, b: a - b).alias(
                "gap"
            )
        )
    )
    if not n_pairs:
        return [0.0] * len(_features(col("counts")))
    # Emit each pair in both orders because the solver needs both classes. This does not change the loss.
    train_df = feature_diffs.select(
        posexplode(array(transform("gap", lambda x: -x), "gap")).alias("label", "gap")
    )
    estimator = LogisticRegression(
        fitIntercept=False, regParam=regularization, maxIter=50, tol=1e-5
    )
    return (
        estimator.fit(train_df.withColumn("features", array_to_vector("gap")))
        .coefficients.toArray()
        .tolist()
    )


def compute_strengths(features_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``doc_id`` and the Bradley-Terry ``strength`` computed from each document's features."""
    terms = (weight * col("features")[i] for i, weight in enumerate(weights))
    return features_df.select("doc_id", sum(terms).alias("strength"))


def _quantiles(strengths: DataFrame, probabilities: Sequence[float]) -> list[float]:
    return strengths.agg(percentile_approx("strength", list(probabilities))).collect()[
        0
    ][0] or [0.0]


def find_best_threshold(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the strength quantile, in 0.1% steps, with the fewest misclassifications. Ties use the middle one."""
    thresholds = _quantiles(strengths, np.linspace(0, 1, _N_QUANTILES + 1).tolist())
    bin_expr = size(
        F.filter(
            lit(np.array(thresholds)), lambda threshold: threshold <= col("strength")
        )
    )
    labelled = strengths.join(
        broadcast_if_small(labels.where("label IN (0, 1)").select("doc_id", "label")),
        "doc_id",
    )
    histogram = np.zeros((2, len(thresholds) + 1), np.int64)
    for label, bin_index, count in (
        labelled.groupBy("label", bin_expr).count().collect()
    ):
        histogram[label, bin_index] = count
    true_negatives, false_negatives = histogram.cumsum(axis=1)[:, :-1]
    errors = false_negatives - true_negatives
    best_indices = np.flatnonzero(errors == errors.min())
    return thresholds[best_indices[len(best_indices) // 2]]


def classify_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Train on ``labels`` (doc_id, label), where 1 is high quality and 0 is low quality, and score every document.

    The threshold is the ``reject_share`` quantile of all strengths, defaulting to the quantile that best fits the
    labels. Null labels and ids are excluded from training. Unless both classes are present, every score is 0.5.

    Returns one row per input row, including null and empty texts, with only these columns: ``doc_id``,
    ``strength``, ``score`` (the probability of being preferred to a text at the threshold) and ``predicted``
    (1 if the score is at least 0.5). Identical texts get identical scores.
    """
    features_df = describe(docs)
    strengths = compute_strengths(
        features_df, fit_weights(features_df, preference_pairs(labels))
    )
    threshold = (
        find_best_threshold(strengths, labels)
        if reject_share is None
        else _quantiles(strengths, [reject_share])[0]
    )
    scored = strengths.withColumn("score", 1 / (1 + exp(threshold - col("strength"))))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

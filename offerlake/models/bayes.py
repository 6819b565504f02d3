"""Naive Bayes over hashed features. Fits in a single pass regardless of the number of features and classes."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame

from offerlake.models.features import (
    ROOM_PER_TRAIT,
    SLOTS_PER_TRAIT,
    build_column_transformer,
    build_hashing_stages,
)


def fit_naive_bayes(
    train_df: DataFrame, extractor: Transformer, label_col: str, prediction_col: str
) -> PipelineModel:
    """Fit a classifier for ``label_col`` on the features from ``extractor``. Predicts null if ``train_df`` is empty."""
    if train_df.isEmpty():
        return PipelineModel([build_column_transformer(prediction_col, "string(null)")])
    encoder = PipelineModel(
        [extractor, *build_hashing_stages(extractor.transform(train_df))]
    )
    # Exclude the label indexer from the saved model, which must be able to score unlabeled rows.
    label_indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train_df)
    # Most hash buckets are empty, so add-one smoothing would dominate the counts of minority classes.
    estimator = NaiveBayes(smoothing=SLOTS_PER_TRAIT / ROOM_PER_TRAIT)
    classifier = estimator.fit(label_indexer.transform(encoder.transform(train_df)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol=prediction_col, labels=label_indexer.labels
    )
    return PipelineModel([*encoder.stages, classifier, label_decoder])

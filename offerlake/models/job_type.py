"""Predict an offer's job type from its tags, title and categorical features."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull

from offerlake.functions.measures import n_offers
from offerlake.models.bayes import fit_naive_bayes
from offerlake.models.features import (
    TAG_FEATURES,
    CATEGORICAL_COLUMNS,
    build_feature_extractor,
)

JOB_TYPE_COLUMN = "specialization_general"

_TITLE_TOKENS_SQL = r"regexp_extract_all(lower(job_title), r'[\p{L}\d+#]+', 0)"


def filter_labeled_offers(offers: DataFrame) -> DataFrame:
    """Keep offers that have a job type label for training or evaluation."""
    return offers.where(isnotnull(JOB_TYPE_COLUMN))


def fit_job_type_model(train_df: DataFrame) -> PipelineModel:
    """Fit a single-pass naive Bayes model that adds ``predicted_type``, which is null if ``train_df`` is empty."""
    return fit_naive_bayes(
        train_df,
        build_feature_extractor(
            CATEGORICAL_COLUMNS, {**TAG_FEATURES, "title": _TITLE_TOKENS_SQL}
        ),
        JOB_TYPE_COLUMN,
        "predicted_type",
    )


def compute_accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per actual job type. The rollup row with a null type holds the overall accuracy."""
    is_correct = col(JOB_TYPE_COLUMN).eqNullSafe(col("predicted_type")).cast("int")
    by_type = predictions.withColumn("is_right", is_correct).rollup(JOB_TYPE_COLUMN)
    return by_type.agg(n_offers(), avg("is_right").alias("accuracy"))

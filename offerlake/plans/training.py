"""Jobs for feature engineering, model training and evaluation, and batch scoring.

Saved models are never overwritten, since scoring jobs may be using them. Use a new directory for each training run.
"""

import logging
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    trunc,
    when,
)

from offerlake import schemas
from offerlake.functions.salary import is_plausible_salary
from offerlake.models import job_type, salary, segments
from offerlake.models.features import (
    TAG_FEATURES,
    build_feature_extractor,
    encode_offers,
    build_feature_vocabulary,
    is_held_out,
)
from offerlake.models.job_type import JOB_TYPE_COLUMN
from offerlake.models.salary import (
    RANGE_TARGETS,
    SALARY_COLUMN,
    SALARY_CATEGORICAL_COLUMNS,
)
from offerlake.operators.current import get_current_offers
from offerlake.session import run_concurrently
from offerlake.sources.files import overwrite_table
from offerlake.sources.scratch import materialize
from offerlake.sources.tables import create_small_df

log = logging.getLogger(__name__)

_LABEL_COLUMNS = (SALARY_COLUMN, "salary_min", "salary_max", "salary_period")
_BACKTEST_SCHEMA = schemas.schema(
    quarter_start=schemas.DATE,
    n_train=schemas.LONG,
    n_test=schemas.LONG,
    baseline_rmse=schemas.DOUBLE,
    model_rmse=schemas.DOUBLE,
)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its holdout predictions, and its holdout metrics keyed by name."""

    model: PipelineModel
    held_out: DataFrame
    scores: dict


def prepare_model_inputs(history: DataFrame) -> DataFrame:
    """Materialize the current offers' model columns, since training and evaluation read them several times."""
    columns = (
        "offer_id",
        "scrap_date",
        "job_title",
        *SALARY_CATEGORICAL_COLUMNS,
        *TAG_FEATURES,
        *_LABEL_COLUMNS,
    )
    return materialize(get_current_offers(history).select(*columns))


def _train_test_split(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    return offers.where(~is_held_out()), offers.where(is_held_out())


def _finalize_training(
    result: TrainingResult, model_name: str, path: str | None
) -> TrainingResult:
    if path is not None:
        result.model.save(path)
    log.info("Held-out scores of the %s model: %s", model_name, result.scores)
    return result


def build_feature_table(offers: DataFrame, output_dir: str) -> DataFrame:
    """Write ``<output_dir>/vocabulary`` and ``<output_dir>/features``, and return the stored feature table."""
    raw_features = materialize(
        build_feature_extractor()
        .transform(offers)
        .select("offer_id", "traits", SALARY_COLUMN, JOB_TYPE_COLUMN)
    )
    vocabulary = overwrite_table(
        build_feature_vocabulary(raw_features), output_dir, "vocabulary"
    )
    features = encode_offers(raw_features, vocabulary).select(
        "offer_id",
        is_held_out().alias("is_held_out"),
        "feature_ids",
        "n_unseen",
        SALARY_COLUMN,
        JOB_TYPE_COLUMN,
    )
    return overwrite_table(features, output_dir, "features")


def train_salary_model(offers: DataFrame, path: str | None = None) -> TrainingResult:
    """Train the salary model, evaluate it on the holdout set, and save it to ``path`` if given."""
    train_df, test_df = _train_test_split(salary.filter_plausible_salaries(offers))
    model = salary.fit_salary_model(train_df)
    predictions = model.transform(test_df).select(
        "offer_id", SALARY_COLUMN, "predicted_salary"
    )
    metrics = {
        SALARY_COLUMN: salary.evaluate_predictions(
            train_df, predictions, SALARY_COLUMN, "predicted_salary"
        )
    }
    return _finalize_training(
        TrainingResult(
            model,
            predictions.withColumnRenamed(SALARY_COLUMN, "actual_salary"),
            metrics,
        ),
        "salary",
        path,
    )


def train_salary_range_model(
    offers: DataFrame, path: str | None = None
) -> TrainingResult:
    """Like ``train_salary_model``, but predict the lower and upper bounds of the monthly salary."""
    train_df, test_df = _train_test_split(salary.filter_plausible_ranges(offers))
    model = salary.fit_salary_model(train_df, RANGE_TARGETS)
    predictions = salary.predict_range(model, test_df).select(
        "offer_id", *RANGE_TARGETS, *RANGE_TARGETS.values()
    )
    metrics = {
        label_col: salary.evaluate_predictions(
            train_df, predictions, label_col, pred_col
        )
        for label_col, pred_col in RANGE_TARGETS.items()
    }
    return _finalize_training(
        TrainingResult(model, predictions, metrics), "salary range", path
    )


def train_job_type_model(offers: DataFrame, path: str | None = None) -> TrainingResult:
    """Train the job-type model, compute overall (key None) and per-type accuracy, and save it to ``path`` if given."""
    train_df, test_df = _train_test_split(job_type.filter_labeled_offers(offers))
    model = job_type.fit_job_type_model(train_df)
    predictions = model.transform(test_df).select(
        "offer_id", JOB_TYPE_COLUMN, "predicted_type"
    )
    metrics = {
        row[JOB_TYPE_COLUMN]: row.accuracy
        for row in job_type.compute_accuracy_by_type(predictions).collect()
    }
    return _finalize_training(
        TrainingResult(
            model,
            predictions.withColumnRenamed(JOB_TYPE_COLUMN, "actual_type"),
            metrics,
        ),
        "job type",
        path,
    )


def train_models(offers: DataFrame, models_dir: str) -> dict[str, TrainingResult]:
    """Train and evaluate both scoring models, saving them to ``<models_dir>/salary`` and ``<models_dir>/job_type``."""
    trainers = {"salary": train_salary_model, "job_type": train_job_type_model}
    results = run_concurrently(
        offers.sparkSession,
        lambda name: trainers[name](offers, f"{models_dir}/{name}"),
        trainers,
    )
    return dict(zip(trainers, results))


def impute_missing_labels(
    offers: DataFrame, models_dir: str, output_dir: str
) -> DataFrame:
    """Write each offer's salary and job type to ``<output_dir>/offers``, imputing missing or implausible values.

    ``models_dir`` must contain the models saved by ``train_models``.
    """
    scored = (
        PipelineModel.load(f"{models_dir}/salary")
        .transform(offers)
        .drop("traits", "slots", "features")
    )
    scored = PipelineModel.load(f"{models_dir}/job_type").transform(scored)
    has_plausible_salary = coalesce(is_plausible_salary(col(SALARY_COLUMN)), lit(False))
    imputed = scored.select(
        "offer_id",
        when(has_plausible_salary, col(SALARY_COLUMN))
        .otherwise(col("predicted_salary"))
        .alias("monthly_salary"),
        (~has_plausible_salary).alias("salary_estimated"),
        coalesce(JOB_TYPE_COLUMN, "predicted_type").alias("job_type"),
        isnull(JOB_TYPE_COLUMN).alias("type_estimated"),
    )
    return overwrite_table(imputed, output_dir, "offers")


def backtest_salary_model(offers: DataFrame) -> DataFrame:
    """Run an expanding-window backtest: evaluate each quarter after the first, training on all earlier quarters."""
    offers_with_quarter = salary.filter_plausible_salaries(offers).withColumn(
        "quarter", trunc("scrap_date", "quarter")
    )

    def evaluate_quarter(quarter: date) -> tuple:
        train_df = offers_with_quarter.where(col("scrap_date") < quarter)
        predictions = salary.fit_salary_model(train_df).transform(
            offers_with_quarter.where(col("quarter") == quarter)
        )
        return quarter, *astuple(
            salary.evaluate_predictions(
                train_df, predictions, SALARY_COLUMN, "predicted_salary"
            )
        )

    quarters = sorted(offers_with_quarter.agg(collect_set("quarter")).first()[0])
    return create_small_df(
        offers.sparkSession,
        run_concurrently(offers.sparkSession, evaluate_quarter, quarters[1:]),
        _BACKTEST_SCHEMA,
    )


def segment_offers(
    offers: DataFrame, output_dir: str, n_segments: int = 15
) -> DataFrame:
    """Cluster tagged offers, writing assignments to ``<output_dir>/offers`` and profiles to ``<output_dir>/segments``."""
    offer_tags = materialize(offers.select("offer_id", "technologies_required"))
    segmented = (
        segments.fit_segments(offer_tags, n_segments)
        .transform(offer_tags)
        .where("size(traits) > 0")
    )
    assignments = overwrite_table(
        segmented.select("offer_id", "segment_no", "technologies_required"),
        output_dir,
        "offers",
    )
    profiles = overwrite_table(
        segments.build_segment_profiles(assignments), output_dir, "segments"
    )
    for profile in profiles.orderBy("segment_no").take(n_segments):
        log.info("Segment %d has %d offers, most often with %s", *profile)
    return assignments.join(broadcast(profiles), "segment_no").select(
        "offer_id", "segment_no", "segment_size"
    )

"""Feature and model queries on current offers. Offers whose ID ends in 8 or 9 form the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.models import salary
from offerlake.models.features import is_held_out
from offerlake.plans import training
from offerlake.queries.inputs import read_current_offers
from offerlake.sources.scratch import scratch_folder
from offerlake.sources.tables import read_table


def _read_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.prepare_model_inputs(read_table(spark, data_dir, "offer_history"))


def offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each offer's terms and tags as indices into a vocabulary fitted on the training set."""
    return training.build_feature_table(
        read_current_offers(spark, data_dir), scratch_folder(spark, "features")
    )


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted monthly salaries for the holdout set."""
    return training.train_salary_model(
        _read_model_inputs(spark, data_dir), scratch_folder(spark, "model")
    ).held_out


def salary_range_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advertised and predicted monthly salary bounds for the holdout set."""
    return training.train_salary_range_model(
        _read_model_inputs(spark, data_dir)
    ).held_out


def job_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted job types for the holdout set."""
    return training.train_job_type_model(
        _read_model_inputs(spark, data_dir), scratch_folder(spark, "model")
    ).held_out


def fill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then return each offer's salary and job type with missing values imputed."""
    offers = _read_model_inputs(spark, data_dir)
    models_dir = scratch_folder(spark, "models")
    training.train_models(offers, models_dir)
    return training.impute_missing_labels(
        offers, models_dir, scratch_folder(spark, "labels")
    )


def salary_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary model's error for each quarter, training on the preceding quarters."""
    return training.backtest_salary_model(_read_model_inputs(spark, data_dir))


def salary_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each seniority level, city, contract type and technology on predicted salary."""
    train_df = salary.filter_plausible_salaries(
        _read_model_inputs(spark, data_dir)
    ).where(~is_held_out())
    return salary.compute_salary_drivers(salary.fit_salary_model(train_df), train_df)


def offer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offers into at most 15 segments by required technologies."""
    return training.segment_offers(
        read_current_offers(spark, data_dir), scratch_folder(spark, "segments")
    )

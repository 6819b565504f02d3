"""Predict monthly salary from an offer's employment terms, city, job type and tags.

Salary is modeled on a log scale, so seniority, location and skills have multiplicative effects. The ridge
regression uses sparse vectors of all features, so the cost of a pass scales with the number of nonzero entries.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    split,
    sqrt,
    when,
)

from offerlake.functions.salary import is_plausible_salary, monthly_salary
from offerlake.functions.vocabulary import PLAUSIBLE_SALARY
from offerlake.models.features import (
    SLOTS_PER_TRAIT,
    CATEGORICAL_COLUMNS,
    build_column_transformer,
    build_feature_extractor,
    build_hashing_stages,
    count_features,
)

SALARY_COLUMN = "salary_equiv_monthly"
SALARY_CATEGORICAL_COLUMNS = (*CATEGORICAL_COLUMNS, "specialization_general")
# Map each label column to its prediction column.
SALARY_TARGET = {SALARY_COLUMN: "predicted_salary"}
RANGE_TARGETS = {"monthly_min": "predicted_min", "monthly_max": "predicted_max"}

# The ridge penalty is equivalent to about five training offers, so it only matters for rare features.
_RIDGE_PENALTY = 2.5 * SLOTS_PER_TRAIT


@dataclass(frozen=True)
class RegressionMetrics:
    """RMSE of a model and of a baseline that always predicts the training mean."""

    n_train: int
    n_test: int
    baseline_rmse: float | None
    model_rmse: float | None


def filter_plausible_salaries(offers: DataFrame) -> DataFrame:
    """Keep offers with a plausible monthly salary for training or evaluation."""
    return offers.where(is_plausible_salary(col(SALARY_COLUMN)))


def filter_plausible_ranges(offers: DataFrame) -> DataFrame:
    """Keep offers with plausible, correctly ordered salary bounds and add ``monthly_min`` and ``monthly_max``."""
    low, high = (
        monthly_salary(col(bound), col("salary_period"))
        for bound in ("salary_min", "salary_max")
    )
    valid_offers = offers.where(
        is_plausible_salary(low) & is_plausible_salary(high) & (low <= high)
    )
    return valid_offers.withColumns({"monthly_min": low, "monthly_max": high})


def fit_salary_model(
    train_df: DataFrame, targets: Mapping[str, str] = SALARY_TARGET
) -> PipelineModel:
    """Fit a salary model with predictions clipped to the plausible range. Predicts null if ``train_df`` is empty."""
    n_train = train_df.count()
    if n_train == 0:
        return PipelineModel(
            [
                build_column_transformer(prediction_col, "double(null)")
                for prediction_col in targets.values()
            ]
        )
    extractor = build_feature_extractor(SALARY_CATEGORICAL_COLUMNS)
    featurized = extractor.transform(train_df)
    stages = [extractor, *build_hashing_stages(featurized)]
    encoded = PipelineModel(stages[1:]).transform(featurized)
    min_salary, max_salary = PLAUSIBLE_SALARY
    for label_col, prediction_col in targets.items():
        regression = LinearRegression(
            predictionCol=f"log_{prediction_col}",
            regParam=_RIDGE_PENALTY / n_train,
            standardization=False,
            solver="l-bfgs",
        )
        stages.append(
            regression.fit(encoded.select("features", log(label_col).alias("label")))
        )
        stages.append(
            build_column_transformer(
                prediction_col,
                f"least(greatest(exp(log_{prediction_col}), {min_salary}), {max_salary})",
            )
        )
    return PipelineModel(stages)


def predict_range(model: PipelineModel, offers: DataFrame) -> DataFrame:
    """Predict salary ranges with a model fitted on ``RANGE_TARGETS``, swapping any inverted bounds."""
    min_col, max_col = RANGE_TARGETS.values()
    return model.transform(offers).withColumns(
        {min_col: least(min_col, max_col), max_col: greatest(min_col, max_col)}
    )


def evaluate_predictions(
    train_df: DataFrame, predictions: DataFrame, label_col: str, prediction_col: str
) -> RegressionMetrics:
    """Compute model and baseline RMSE against ``label_col`` on holdout offers."""
    n_train, train_mean = train_df.agg(count("*"), avg(label_col)).first()
    estimates = (lit(train_mean).cast("double"), col(prediction_col))
    rmses = (sqrt(avg(F.pow(estimate - col(label_col), 2))) for estimate in estimates)
    return RegressionMetrics(n_train, *predictions.agg(count("*"), *rmses).first())


def _add_feature_weights(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``weight``, each feature's individual contribution to the predicted log salary."""
    match model.stages:
        case [_, *hashing_stages, regression, _]:
            predictions = PipelineModel([*hashing_stages, regression]).transform(
                features.withColumn("traits", array("trait"))
            )
            return predictions.withColumn(
                "weight", col(regression.getPredictionCol()) - regression.intercept
            )
    return features.withColumn("weight", lit(0.0))


def compute_salary_drivers(model: PipelineModel, train_df: DataFrame) -> DataFrame:
    """Compute each feature's effect on predicted salary, as a percentage and as an amount at the geometric mean salary.

    Categorical features such as city are compared with the average offer. A tag is compared with the same offer
    without that tag.
    """
    n_train, mean_log_salary = train_df.agg(
        count("*"), coalesce(avg(log(SALARY_COLUMN)), lit(0.0))
    ).first()
    parts = split("trait", "=", 2)
    features = _add_feature_weights(
        model,
        count_features(
            build_feature_extractor(SALARY_CATEGORICAL_COLUMNS).transform(train_df),
            min_offers=1,
        ),
    )
    features = features.withColumns({"factor": parts[0], "value": parts[1]})

    # Safe to broadcast: there is only one row per source column.
    totals = features.groupBy("factor").agg(
        expr("sum(weight * n_offers) AS factor_total")
    )
    features = features.join(broadcast(totals), "factor")
    mean_weight = col("factor_total") / max(n_train, 1)
    effect = expm1(
        col("weight")
        - when(col("factor").isin(*SALARY_CATEGORICAL_COLUMNS), mean_weight).otherwise(
            0
        )
    )
    salary_effect = (effect * math.exp(mean_log_salary)).alias("salary_effect")
    return features.select(
        "factor",
        "value",
        "n_offers",
        (effect * 100).alias("percent_effect"),
        salary_effect,
    )

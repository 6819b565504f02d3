"""Classify job titles into canonical roles using manually labeled titles as training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, lit

from offerlake.models.bayes import fit_naive_bayes
from offerlake.models.features import build_feature_extractor
from offerlake.operators.skew import lookup_join

_UNACCENTED_PHRASE_SQL = "translate(phrase, 'ąćęłńóśźż', 'acelnoszz')"
# Character n-grams are robust to typos, abbreviations and feminine forms. Word bigrams distinguish similar roles.
_FEATURE_EXPRESSIONS = {
    "whole": f"array({_UNACCENTED_PHRASE_SQL})",
    "word": f"split({_UNACCENTED_PHRASE_SQL}, ' ')",
    "pair": f"regexp_extract_all({_UNACCENTED_PHRASE_SQL}, '(?<![^ ])(?=([^ ]+ [^ ]+))')",
    "letters": f"regexp_extract_all(' ' || {_UNACCENTED_PHRASE_SQL} || ' ', '(?=(....))')",
}


def predict_roles(
    titles: DataFrame, labeled_titles: DataFrame, min_coverage: float = 0.5
) -> DataFrame:
    """Predict ``learnt_role`` for each ``phrase``, training on the ``(phrase, role)`` rows of ``labeled_titles``.

    A phrase's true role may be missing from the labels, so the prediction is null unless the fraction of its
    features seen with the predicted role in training is at least ``min_coverage``.
    """
    extractor = build_feature_extractor((), _FEATURE_EXPRESSIONS)
    train_df = labeled_titles.where("phrase != '' AND role != ''").select(
        "phrase", "role"
    )
    model = fit_naive_bayes(train_df, extractor, "role", "learnt_role")
    predictions = model.transform(titles.select("phrase").distinct()).select(
        "phrase", "learnt_role"
    )

    def explode_features(df: DataFrame) -> DataFrame:
        featurized = extractor.transform(df.toDF(*predictions.columns))
        return featurized.select(*predictions.columns, explode("traits").alias("trait"))

    seen_features = (
        explode_features(train_df)
        .drop("phrase")
        .distinct()
        .withColumn("is_seen", lit(True))
    )
    features = lookup_join(
        explode_features(predictions),
        seen_features,
        ["learnt_role", "trait"],
        spread_by=["phrase"],
    )
    coverage_checks = features.groupBy(*predictions.columns).agg(
        (count("is_seen") >= min_coverage * count("*")).alias("is_sure")
    )
    return lookup_join(
        titles,
        coverage_checks.where("is_sure").drop("is_sure"),
        ["phrase"],
        spread_by=titles.columns,
    )

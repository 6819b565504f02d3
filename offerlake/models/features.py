"""Feature extraction and encoding. An offer's features are a set of strings such as ``work_mode=remote``."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    asc,
    col,
    collect_list,
    desc,
    explode_outer,
    lit,
    size,
    sort_array,
    substring,
    unwrap_udt,
)

from offerlake.functions.measures import n_offers
from offerlake.operators.ranking import with_running_total
from offerlake.operators.skew import lookup_join

CATEGORICAL_COLUMNS = (
    "contract_type",
    "work_schedule",
    "position_level",
    "work_mode",
    "location_city",
)
TAG_FEATURES = {
    name: name for name in ("technologies_required", "technologies_optional")
}
MIN_OFFERS = 5
# Vocabularies up to this size are broadcast to every task. Larger ones are joined instead.
MAX_LOOKUP_FEATURES = 20_000

# Each feature is hashed into two buckets. Vectors have at least ROOM_PER_TRAIT buckets per feature,
# capped at a size the solvers can handle.
SLOTS_PER_TRAIT, ROOM_PER_TRAIT = 2, 32
_MAX_HASH_BITS = 18


def is_held_out() -> Column:
    """Return whether an offer is in the holdout set. The split is based on offer ID, so it is stable across runs."""
    return substring("offer_id", -1, 1).isin("8", "9")


def build_column_transformer(output_col: str, sql: str) -> SQLTransformer:
    """Build a pipeline stage that adds one column from a SQL expression and is saved with the model."""
    return SQLTransformer(statement=f"SELECT *, {sql} AS {output_col} FROM __THIS__")


def build_feature_extractor(
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
    array_exprs: Mapping[str, str] = TAG_FEATURES,
) -> SQLTransformer:
    """Build a stage that adds an offer's distinct features as ``traits``, skipping null and empty values.

    ``categorical_cols`` lists string columns. ``array_exprs`` maps names to SQL expressions that return string arrays.
    """

    def build_feature_sql(name: str, value: str) -> str:
        return f"if({value} != '', '{name}=' || {value}, null)"

    scalar_features = f"array({', '.join(build_feature_sql(name, name) for name in categorical_cols)})"
    array_features = [
        f"transform(coalesce({sql}, array()), entry -> {build_feature_sql(name, 'entry')})"
        for name, sql in array_exprs.items()
    ]
    return build_column_transformer(
        "traits",
        f"array_except(concat({', '.join([scalar_features, *array_features])}), array(null))",
    )


def count_features(featurized: DataFrame, min_offers: int = MIN_OFFERS) -> DataFrame:
    """Count offers per feature (``trait``), keeping features that occur in at least ``min_offers`` offers."""
    # With a plain explode, Spark would evaluate each array a second time to filter out empty ones.
    features = featurized.select(explode_outer("traits").alias("trait")).dropna()
    counts = features.groupBy("trait").agg(n_offers())
    return counts.where(col("n_offers") >= min_offers)


def _frequency_desc_order() -> list[Column]:
    return [desc("n_offers"), asc("trait")]


def _build_vectorizer(feature_names: list[str]) -> CountVectorizerModel:
    # MLlib requires a non-empty vocabulary. The empty string is a safe placeholder because no offer has that feature.
    return CountVectorizerModel.from_vocabulary(
        feature_names or [""], inputCol="traits", outputCol="features"
    )


def build_hashing_stages(featurized: DataFrame) -> list[Transformer]:
    """Build stages that hash ``traits`` into a sparse binary ``features`` vector without collecting a vocabulary.

    All features are kept, regardless of cardinality. Features that collide in one bucket are distinguished by the other.
    """
    cardinality = featurized.select(explode_outer("traits").alias("trait")).agg(
        approx_count_distinct("trait")
    )
    n_bits = min(
        (ROOM_PER_TRAIT * max(cardinality.first()[0], 1)).bit_length(), _MAX_HASH_BITS
    )
    salted_features = ", ".join(
        f"transform(traits, trait -> '{salt}' || trait)"
        for salt in range(SLOTS_PER_TRAIT)
    )
    hashing_tf = HashingTF(
        inputCol="slots", outputCol="features", numFeatures=1 << n_bits, binary=True
    )
    return [build_column_transformer("slots", f"concat({salted_features})"), hashing_tf]


def build_feature_vocabulary(
    featurized: DataFrame, min_offers: int = MIN_OFFERS
) -> DataFrame:
    """Assign zero-based IDs, by descending frequency, to features found in at least ``min_offers`` training offers."""
    counts = count_features(featurized.where(~is_held_out()), min_offers)
    ranked = with_running_total(counts, [], _frequency_desc_order(), weight=lit(1))
    return ranked.select(
        col("weight_before").cast("int").alias("feature_id"), "trait", "n_offers"
    )


def _encode_with_vectorizer(
    featurized: DataFrame, feature_names: list[str]
) -> DataFrame:
    return (
        _build_vectorizer(feature_names)
        .transform(featurized)
        .withColumn("feature_ids", unwrap_udt("features")["indices"])
    )


def _encode_with_join(featurized: DataFrame, vocabulary: DataFrame) -> DataFrame:
    features = featurized.select("offer_id", explode_outer("traits").alias("trait"))
    indexed = lookup_join(
        features,
        vocabulary.select("trait", "feature_id"),
        ["trait"],
        spread_by=["offer_id"],
    )
    feature_ids = indexed.groupBy("offer_id").agg(
        sort_array(collect_list("feature_id")).alias("feature_ids")
    )
    return featurized.join(feature_ids, "offer_id")


def encode_offers(
    featurized: DataFrame, vocabulary: DataFrame, max_lookup: int = MAX_LOOKUP_FEATURES
) -> DataFrame:
    """Add each offer's sorted ``feature_ids`` and its out-of-vocabulary feature count, ``n_unseen``."""
    feature_names = [
        row.trait for row in vocabulary.orderBy("feature_id").take(max_lookup + 1)
    ]
    can_broadcast = len(feature_names) <= max_lookup
    encoded = (
        _encode_with_vectorizer(featurized, feature_names)
        if can_broadcast
        else _encode_with_join(featurized, vocabulary)
    )
    return encoded.withColumn("n_unseen", size("traits") - size("feature_ids"))

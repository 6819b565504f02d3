"""Cluster offers into job segments using only their required technologies."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from offerlake.analytics.technologies import leading_technologies
from offerlake.functions.measures import n_offers
from offerlake.functions.text import distinct_non_null
from offerlake.models.features import build_column_transformer, build_hashing_stages
from offerlake.operators.current import explode_technologies_with_total


def fit_segments(
    offers: DataFrame, n_segments: int = 15, seed: int = 7
) -> PipelineModel:
    """Fit a k-means model that adds each offer's distinct tags as ``traits`` and its cluster as ``segment_no``.

    Trains on individual offers rather than weighted tag sets because MLlib ignores weights when initializing
    centroids. Vectors are L2-normalized so that outliers with very many tags do not form their own clusters.
    """
    extractor = build_column_transformer(
        "traits",
        "array_except(coalesce(technologies_required, array()), array('', null))",
    )
    tagged_offers = extractor.transform(offers).where("size(traits) > 0")
    if tagged_offers.isEmpty():
        return PipelineModel([extractor, build_column_transformer("segment_no", "0")])
    encoder = PipelineModel(
        [
            *build_hashing_stages(tagged_offers),
            Normalizer(inputCol="features", outputCol="unit"),
        ]
    )
    # MLlib's block solver fails when there are fewer distinct vectors than clusters.
    k_means = KMeans(
        k=n_segments,
        featuresCol="unit",
        predictionCol="segment_no",
        seed=seed,
        tol=0.01,
        solver="row",
    )
    return PipelineModel(
        [extractor, *encoder.stages, k_means.fit(encoder.transform(tagged_offers))]
    )


def build_segment_profiles(segmented: DataFrame, n_tags: int = 5) -> DataFrame:
    """Return each segment's size and its ``n_tags`` most frequent tags."""
    counts = (
        explode_technologies_with_total(segmented)
        .groupBy("segment_no", "technology")
        .agg(n_offers())
    )
    top_technologies = leading_technologies(
        counts, "segment_no", n_tags
    ).withColumnRenamed("group_size", "segment_size")
    ranked_tags = sort_array(collect_list(struct("tech_rank", "technology")))[
        "technology"
    ]
    return top_technologies.groupBy("segment_no", "segment_size").agg(
        distinct_non_null(ranked_tags).alias("top_tags")
    )

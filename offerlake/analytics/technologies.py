"""Technology demand and co-occurrence analytics."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_first,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    try_divide,
    when,
)

from offerlake.analytics.market import with_posted_month
from offerlake.functions.measures import n_offers, total
from offerlake.functions.text import distinct_entries
from offerlake.operators.components import connected_components, assign_components
from offerlake.operators.current import explode_technologies_with_total
from offerlake.operators.dictionary import standardize_tags
from offerlake.operators.skew import lookup_join
from offerlake.sources.scratch import materialize


def technology_demand(offers: DataFrame) -> DataFrame:
    """Count the offers that list each technology as required and as optional."""
    tag_lists = array(
        distinct_entries("technologies_required"),
        distinct_entries("technologies_optional"),
    )
    tags = offers.select(posexplode(tag_lists).alias("list_no", "tags")).withColumn(
        "technology", explode("tags")
    )
    return tags.groupBy("technology").agg(
        expr("count_if(list_no = 0) AS n_required"),
        expr("count_if(list_no = 1) AS n_optional"),
    )


def technology_trend(offers: DataFrame) -> DataFrame:
    """Compute each technology's share of monthly postings, along with its share in the previous month."""
    dated_offers = with_posted_month(offers.where("date_added IS NOT NULL"))
    month_window = Window.partitionBy("technology").orderBy("posted_month")
    is_consecutive_month = add_months(lag("posted_month").over(month_window), 1) == col(
        "posted_month"
    )
    counts = materialize(
        explode_technologies_with_total(dated_offers)
        .groupBy("technology", "posted_month")
        .agg(n_offers())
        .withColumn(
            "n_before", when(is_consecutive_month, lag("n_offers").over(month_window))
        )
    )
    totals = counts.where("technology IS NULL").selectExpr(
        "posted_month", "n_offers AS n_all", "n_before AS n_all_before"
    )
    return lookup_join(
        counts.where("technology IS NOT NULL"), totals, ["posted_month"], ["technology"]
    ).selectExpr(
        "technology",
        "posted_month",
        "n_offers",
        "n_offers / n_all AS offer_share",
        "coalesce(n_before, 0) / n_all_before AS prev_share",
    )


def leading_technologies(counts: DataFrame, group_col: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` technologies per ``group_col``, with ``tech_rank`` and ``group_size`` columns.

    ``counts`` holds ``n_offers`` per group and technology, plus a group total row with a null technology.
    No technology's count can exceed the total, so that row sorts first and is also returned, with rank 0.
    """
    window = Window.partitionBy(group_col).orderBy(
        desc("n_offers"), asc_nulls_first("technology")
    )
    ranked = counts.withColumn("tech_rank", row_number().over(window)).where(
        col("tech_rank") <= top_n + 1
    )
    return ranked.withColumns(
        {
            "tech_rank": col("tech_rank") - 1,
            "group_size": first("n_offers").over(window),
        }
    )


def top_technologies(
    offers: DataFrame, aliases: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most frequently required technologies per job type, using canonical names."""
    job_type_col = "specialization_general"
    tags = standardize_tags(offers.where(isnotnull(job_type_col)), aliases).select(
        "offer_id", job_type_col, "technology"
    )
    counts = tags.distinct().groupBy(job_type_col, "technology").agg(n_offers())
    share = (col("n_offers") / col("group_size")).alias("offer_share")
    ranked = leading_technologies(counts, job_type_col, top_n).where(
        "technology IS NOT NULL"
    )
    return ranked.select(job_type_col, "tech_rank", "technology", "n_offers", share)


def tag_sets(offers: DataFrame) -> DataFrame:
    """Count offers per distinct sorted list of required ``tags`` and materialize the result for reuse.

    This deduplicates identical tag lists before any tag combinations are generated.
    """
    tag_lists = offers.select(
        sort_array(distinct_entries("technologies_required")).alias("tags")
    )
    return materialize(
        tag_lists.groupBy("tags").agg(n_offers()).where("size(tags) > 0")
    )


def _explode_tags(tag_lists: DataFrame) -> DataFrame:
    return tag_lists.withColumn("technology", explode("tags"))


def _tag_counts(tag_lists: DataFrame) -> DataFrame:
    return _explode_tags(tag_lists).groupBy("technology").agg(total("n_offers"))


def _explode_next_tag(tag_lists: DataFrame, output_col: str) -> DataFrame:
    """Explode ``tags`` into ``output_col``, keeping only the subsequent tags in each row's ``tags``."""
    exploded = tag_lists.select("*", posexplode("tags").alias("position", output_col))
    return exploded.withColumn(
        "tags", F.slice("tags", col("position") + 2, F.size("tags"))
    ).drop("position")


def _pair_counts(
    tag_lists: DataFrame, tag_counts: DataFrame, min_offers: int = 1
) -> DataFrame:
    """Count co-occurring tag pairs, streaming each row's pairs directly into a partial aggregate."""
    cooccurrences = _explode_next_tag(_explode_next_tag(tag_lists, "tech_a"), "tech_b")
    pairs = cooccurrences.groupBy("tech_a", "tech_b").agg(
        F.sum("n_offers").alias("n_both")
    )
    pairs = pairs.where(col("n_both") >= min_offers)
    pairs = lookup_join(
        pairs, tag_counts.toDF("tech_a", "n_a"), ["tech_a"], spread_by=["tech_b"]
    )
    pairs = lookup_join(
        pairs, tag_counts.toDF("tech_b", "n_b"), ["tech_b"], spread_by=["tech_a"]
    )
    return pairs.withColumn("jaccard", expr("n_both / (n_a + n_b - n_both)"))


def technology_pairs(offers: DataFrame) -> DataFrame:
    """Return pairs of technologies that are required together, with their lift and Jaccard similarity."""
    tag_lists = tag_sets(offers)
    n_tagged = tag_lists.agg(total("n_offers")).scalar().cast("double")
    lift = col("n_both") * n_tagged / (col("n_a").cast("double") * col("n_b"))
    pairs = _pair_counts(tag_lists, materialize(_tag_counts(tag_lists)))
    return pairs.select(
        "tech_a", "tech_b", "n_both", "n_a", "n_b", lift.alias("lift"), "jaccard"
    )


def technology_families(
    offers: DataFrame, min_offers: int = 5, min_jaccard: float = 0.2
) -> DataFrame:
    """Cluster strongly co-occurring technologies into connected components, named by their most frequent member."""
    tag_lists = tag_sets(offers)
    tag_counts = materialize(_tag_counts(tag_lists))
    pairs = _pair_counts(_drop_rare_tags(tag_lists, min_offers), tag_counts, min_offers)
    edges = pairs.where(col("jaccard") >= min_jaccard)
    components = connected_components(edges.select("tech_a", "tech_b"))
    families = assign_components(
        tag_counts, "technology", components, weight="n_offers"
    )
    return families.withColumnsRenamed(
        {"leader": "family_name", "group_size": "family_size"}
    )


def _drop_rare_tags(tag_lists: DataFrame, min_offers: int) -> DataFrame:
    frequent_tags = (
        _tag_counts(tag_lists).where(col("n_offers") >= min_offers).select("technology")
    )
    filtered = lookup_join(
        _explode_tags(tag_lists),
        frequent_tags,
        ["technology"],
        spread_by=["tags"],
        how="left_semi",
    )
    filtered_lists = filtered.groupBy("tags", "n_offers").agg(
        collect_list("technology").alias("kept")
    )
    return filtered_lists.select(sort_array("kept").alias("tags"), "n_offers")


def technology_stacks(
    offers: DataFrame,
    max_size: int = 4,
    min_offers: int = 5,
    support_divisor: int = 500,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` technologies, with exact counts.

    An itemset must occur in at least ``min_offers`` offers and at least ``1 / support_divisor`` of tagged offers.
    Each level extends only the frequent itemsets, by one frequent tag (Apriori). MLlib's FPGrowth has no
    itemset size limit, so a few duplicates of one long tag list would cause a combinatorial explosion.
    """
    tag_lists = tag_sets(offers)
    n_tagged = tag_lists.agg(total("n_offers")).first()[0]
    min_support_count = max(min_offers, math.ceil(n_tagged / support_divisor))
    # Shuffle by the first tag to distribute the combinations of a long list across many tasks.
    prefixes = _explode_next_tag(
        _drop_rare_tags(tag_lists, min_support_count), "tag_1"
    ).where("size(tags) > 0")
    candidates = materialize(prefixes.groupBy("tag_1", "tags").agg(total("n_offers")))

    tag_cols, itemsets_by_size = ["tag_1"], []
    for size in range(2, max_size + 1):
        tag_cols.append(f"tag_{size}")
        candidates = _explode_next_tag(candidates, tag_cols[-1])
        frequent = (
            candidates.groupBy(*tag_cols)
            .agg(total("n_offers"))
            .where(col("n_offers") >= min_support_count)
        )
        if size < max_size:
            frequent = materialize(frequent)
            candidates = lookup_join(
                candidates,
                frequent.select(*tag_cols),
                tag_cols,
                spread_by=["tags"],
                how="left_semi",
            )
        itemsets_by_size.append(
            frequent.select(array(*tag_cols).alias("technologies"), "n_offers")
        )
    return reduce(DataFrame.union, itemsets_by_size).select(
        "technologies",
        F.size("technologies").alias("stack_size"),
        "n_offers",
        try_divide("n_offers", lit(n_tagged)).alias("offer_share"),
    )

"""Find each offer's closest competitors by Jaccard similarity of required tags, without materializing candidate pairs.

Among offers that share a given set of tags with an offer, the most similar are those with the fewest other tags.
Each tag subset is therefore a blocking key, and an offer is compared only with the few shortest tag lists per block.
Subsets are never shuffled: tags are sorted from rare to common, Spark groups offers by subset prefix (``stem``), and
each task enumerates the subsets for its prefixes. A prefix with too many subsets is split on the next tag.

Long tag lists have too many subsets to enumerate, so they are compared with all offers of the same seniority in tiles
of bounded size. Each prefix or tile emits only the top matches per offer, and only a few representative offers per
distinct tag set take part in either step.
"""

from functools import reduce
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offerlake.analytics import overlaps
from offerlake.functions.text import distinct_entries
from offerlake.operators.skew import broadcast_if_small, lookup_join, salt
from offerlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(overlaps)

N_MATCHES = 5
COMBINED_TAGS = 10
GROUP_SIZE = 1 << 18

_ORDERED_TAGS = 128
_MAX_GROUPS_PER_TASK = 16
# Approximate memory cost of one row in a task, measured in subsets.
_ROW_SUBSETS = 2


def _top_n_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column | str], n_rows: int
) -> DataFrame:
    """Return the top ``n_rows`` rows per key. Each task applies the limit locally before the shuffle."""
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("place") <= n_rows).drop("place")


def _top_candidates_across_employers(
    candidates: DataFrame, keys: list[str], order_by: list[str], n_matches: int
) -> DataFrame:
    """Keep enough candidates per key to retain the top ``n_matches`` after excluding any one company."""
    return _top_n_per_key(
        _top_n_per_key(candidates, [*keys, "company"], order_by, n_matches),
        keys,
        order_by,
        2 * n_matches,
    )


def _sort_tags_by_frequency(tagged: DataFrame) -> Column:
    """Sort ``tags`` with the most frequent last. This reduces prefix skew and does not affect the matches."""
    counts = tagged.select(explode("tags").alias("tag")).groupBy("tag").count()
    top_tags = [
        row.tag for row in counts.orderBy(desc("count"), "tag").take(_ORDERED_TAGS)
    ]
    frequent_tags = lit(top_tags[::-1]).cast("array<long>")
    return concat(
        array_except("tags", frequent_tags), array_intersect(frequent_tags, "tags")
    )


def _partition_by_group(df: DataFrame, n_groups: int) -> GroupedData:
    """Repartition and group by ``group``, exceeding the session's partition count if needed to cap groups per task."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        min(n_partitions, n_groups), ceil(n_groups / _MAX_GROUPS_PER_TASK)
    )
    return (
        df.withColumn("group", col("group").cast("int"))
        .repartitionById(n_partitions, "group")
        .groupBy("group")
    )


def _match_schema(offers: DataFrame) -> str:
    id_type = offers.schema["offer_id"].dataType.simpleString()
    return f"offer_id {id_type}, rivals array<{id_type}>, similarities array<double>"


def _merge_top_matches(matches: DataFrame, n_groups: int, n_matches: int) -> DataFrame:
    """Merge partial results into one row per offer, keeping its top ``n_matches`` matches."""
    groups = _partition_by_group(
        matches.withColumn("group", salt(["offer_id"], n_groups)), n_groups
    )
    return groups.applyInArrow(
        lambda group: overlaps.merge_matches(group, n_matches), _match_schema(matches)
    )


def _split_large_prefixes(prefixes: DataFrame, n_matches: int) -> DataFrame:
    """Salt each large prefix into ``n_parts`` blocks, replicating the offers with the fewest tags to every block."""
    prefixes = prefixes.withColumn("part", pmod(xxhash64("offer_id"), "n_parts"))
    shortest = _top_candidates_across_employers(
        prefixes, ["stem"], ["n_tags", "offer_id"], n_matches
    )
    replicas = shortest.withColumn(
        "part", explode(expr("array_remove(sequence(0L, n_parts - 1), part)"))
    )
    return (
        prefixes.unionByName(replicas)
        .withColumn("stem", xxhash64("stem", "part"))
        .drop("part", "n_parts")
    )


def _build_tag_prefixes(
    short_lists: DataFrame, n_matches: int, group_size: int
) -> DataFrame:
    """Expand offers into prefixes (``stem``) of ``depth`` tags and suffixes (``rest``), bounding subsets per prefix."""
    offer_cols = ("offer_id", "company", "n_tags")
    finalized = []
    prefixes = short_lists.selectExpr(
        *offer_cols[:2],
        "size(tags) AS n_tags",
        "level AS stem",
        "0 AS depth",
        "tags AS rest",
    )
    while True:
        prefixes = prefixes.select("*", posexplode("rest")).selectExpr(
            *offer_cols,
            "xxhash64(stem, col) AS stem",
            "depth + 1 AS depth",
            "slice(rest, pos + 2, size(rest)) AS rest",
        )
        sizes = prefixes.groupBy("stem").agg(
            F.sum(F.pow(2, size("rest")) + _ROW_SUBSETS).alias("size"),
            F.ceil(count("*") * (1 + _ROW_SUBSETS) / group_size).alias("n_parts"),
        )
        # There is at most one oversized prefix per ``group_size`` subsets, so the result is small enough to broadcast.
        oversized, n_oversized = materialize_with_count(
            sizes.where(col("size") > group_size).drop("size")
        )
        if not n_oversized:
            return reduce(DataFrame.unionByName, finalized, prefixes)
        finalized.append(prefixes.join(broadcast(oversized), "stem", "left_anti"))
        prefixes = prefixes.join(broadcast(oversized), "stem")
        prefix_only = prefixes.withColumn("rest", F.slice("rest", 1, 0))
        finalized += [
            prefix_only.where("n_parts = 1").drop("n_parts"),
            _split_large_prefixes(prefix_only.where("n_parts > 1"), n_matches),
        ]


def _match_short_lists(
    short_lists: DataFrame, n_subsets: float, n_matches: int, group_size: int
) -> DataFrame:
    """Find each offer's top matches among short tag lists. A pair's full overlap is under its rarest shared tag."""
    # Prefixes are hashed into groups, so target half capacity on average to allow for uneven sizes.
    n_groups = max(1, ceil(2 * n_subsets / group_size))
    prefixes = _build_tag_prefixes(short_lists, n_matches, group_size).withColumn(
        "group", salt(["stem"], n_groups)
    )
    groups = _partition_by_group(prefixes, n_groups)
    partial_matches = groups.applyInArrow(
        lambda group: overlaps.subset_matches(group, n_matches),
        _match_schema(short_lists),
    )
    return _merge_top_matches(partial_matches, n_groups, n_matches)


def _match_long_lists(
    representatives: DataFrame,
    short_matches: DataFrame,
    n_matches: int,
    group_size: int,
) -> DataFrame:
    """Find matches involving a long tag list, including all that rank in an offer's top N given ``short_matches``."""
    grid_sizes = representatives.groupBy("level").agg(
        F.ceil(F.sum(size("tags")) / group_size).alias("n_rows"),
        F.ceil(F.sum(when(col("is_long"), size("tags"))) / group_size).alias(
            "n_columns"
        ),
    )
    grid_sizes, metrics = materialize_with_metrics(
        grid_sizes.where("n_columns > 0"), n_tiles=expr("sum(n_rows * n_columns)")
    )
    thresholds = short_matches.select(
        "offer_id", get("similarities", n_matches - 1).alias("floor")
    )
    # Long lists get their matches on the probe side, so give them an unreachable threshold on the candidate side.
    threshold = expr("if(is_long, 2.0D, coalesce(floor, 0.0D))")
    candidates = representatives.join(
        thresholds.hint("merge"), "offer_id", "left"
    ).withColumn("floor", threshold)
    probes = representatives.where("is_long").withColumn("floor", lit(0.0))

    def assign_tiles(
        df: DataFrame, is_probe: bool, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        tiled = lookup_join(
            df, grid_sizes, ["level"], ["offer_id"], how="inner"
        ).selectExpr(
            "*",
            f"pmod(xxhash64(offer_id), n_{hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, n_{replica_axis}s - 1)) AS {replica_axis}",
        )
        tile_keys = ("level", "row", "column")
        return tiled.select(
            *tile_keys,
            "offer_id",
            "company",
            "tags",
            "floor",
            lit(is_probe).alias("is_probe"),
        )

    n_partitions = max(
        min(metrics["n_tiles"], 256), ceil(metrics["n_tiles"] / _MAX_GROUPS_PER_TASK)
    )
    combined = assign_tiles(candidates, False, "row", "column").unionByName(
        assign_tiles(probes, True, "column", "row")
    )
    tiles = combined.repartition(n_partitions, "level", "row", "column").groupBy(
        "level", "row", "column"
    )
    return tiles.applyInArrow(
        lambda tile: overlaps.long_list_matches(tile, n_matches),
        _match_schema(representatives),
    )


def _match_representatives(
    representatives: DataFrame, n_matches: int, combined_tags: int, group_size: int
) -> DataFrame:
    """Return the ranked matches (``rivals``) and their ``similarities`` for each representative that has a match."""
    representatives = representatives.withColumn(
        "is_long", size("tags") > combined_tags
    )
    n_subsets = when(
        ~col("is_long"), F.pow(2, size("tags")) + _ROW_SUBSETS * size("tags")
    )
    n_subsets, n_long = representatives.agg(
        F.sum(n_subsets), count_if("is_long")
    ).first()
    short_matches = materialize(
        _match_short_lists(
            representatives.where("NOT is_long"), n_subsets or 0, n_matches, group_size
        )
    )
    if not n_long:
        return short_matches
    long_matches, n_match_rows = materialize_with_count(
        _match_long_lists(representatives, short_matches, n_matches, group_size)
    )
    changed_ids = broadcast_if_small(long_matches.select("offer_id"))
    n_groups = 2 * n_match_rows * n_matches // group_size + 1
    merged = _merge_top_matches(
        short_matches.join(changed_ids, "offer_id", "left_semi").unionByName(
            long_matches
        ),
        n_groups,
        n_matches,
    )
    return materialize(
        short_matches.join(changed_ids, "offer_id", "left_anti").unionByName(merged)
    )


def _match_remaining_offers(
    tagged: DataFrame, representatives: DataFrame, matches: DataFrame, n_matches: int
) -> DataFrame:
    """Match non-representative offers to other employers' representatives with identical tags. If there are too few,
    reuse the ``matches`` of a representative from the same employer, which is guaranteed to exist in that case.
    """
    same_tag_offers = sort_array(collect_list(struct("offer_id", "company"))).alias(
        "twins"
    )
    tag_sets = (
        representatives.groupBy("level", sort_array("tags").alias("tags"))
        .agg(same_tag_offers)
        .where(size("twins") >= n_matches)
    )
    offers = lookup_join(tagged, tag_sets, ["level", "tags"], ["offer_id"], how="inner")
    remaining = offers.where("NOT array_contains(twins.offer_id, offer_id)").selectExpr(
        "offer_id",
        f"slice(filter(twins, twin -> twin.company != company).offer_id, 1, {n_matches}) AS rivals",
        "get(filter(twins, twin -> twin.company = company), 0).offer_id AS holder",
    )
    remaining = materialize(remaining)
    has_enough_matches = size("rivals") == n_matches
    exact_matches = remaining.where(has_enough_matches).withColumn(
        "similarities", array_repeat(lit(1.0), n_matches)
    )
    fallback_offers = remaining.where(~has_enough_matches).drop("rivals")
    representative_ids = broadcast_if_small(fallback_offers.select("holder").distinct())
    fallback_matches = matches.withColumnRenamed("offer_id", "holder").join(
        representative_ids, "holder", "left_semi"
    )
    return exact_matches.unionByName(
        lookup_join(
            fallback_offers, fallback_matches, ["holder"], ["offer_id"], how="inner"
        )
    ).drop("holder")


def similar_offers(
    offers: DataFrame,
    n_matches: int = N_MATCHES,
    combined_tags: int = COMBINED_TAGS,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return each offer's top ``n_matches`` by tag similarity among other employers' offers of the same seniority.

    Offers with no employer or tags are excluded, and a match must share at least one tag. Similarities and rankings
    are exact; ranks start at 1 and ties go to the smaller id. ``combined_tags`` only sets the length above which a tag
    list counts as long, and ``group_size`` the approximate number of subsets or tags a task holds in memory at once.
    """
    tagged = offers.where("company_name IS NOT NULL").select(
        "offer_id",
        xxhash64("position_level").alias("level"),
        xxhash64("company_name").alias("company"),
        sort_array(
            transform(
                distinct_entries("technologies_required"), lambda tag: xxhash64(tag)
            )
        ).alias("tags"),
    )
    tagged = materialize(tagged).where("size(tags) > 0")
    representatives = _top_candidates_across_employers(
        tagged, ["level", "tags"], ["offer_id"], n_matches
    )
    representatives = materialize(
        representatives.withColumn("tags", _sort_tags_by_frequency(tagged))
    )
    matches = _match_representatives(
        representatives, n_matches, combined_tags, group_size
    )
    matches = matches.unionByName(
        _match_remaining_offers(tagged, representatives, matches, n_matches)
    )
    ranked = matches.select(
        "offer_id", "similarities", posexplode("rivals").alias("at", "similar_offer_id")
    )
    return ranked.selectExpr(
        "offer_id",
        "at + 1 AS match_rank",
        "similar_offer_id",
        "similarities[at] AS similarity",
    )

"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Exact duplicates are merged first. Texts whose signatures match in a band share a bucket, and two texts in a bucket
are linked if their exact similarity meets the threshold. Classes are the connected components of the resulting
graph. One bucket may hold a large share of the corpus, so candidate pairs are never enumerated. Instead, each pass:

1. Picks the largest class as the anchor of every bucket that spans several classes. Buckets with the same anchor form
   an anchor group, which contains each text once regardless of how many bands it shares.
2. Splits each group into blocks of bounded size, anchor blocks first. A task takes a tile (a leading block paired with
   a non-anchor block), verifies its texts against each other and emits only the class merges. The leading blocks have
   then been compared with all others and are dropped. Most groups need a single task and finish here.
3. Prunes the rest of the large groups with a similarity upper bound: a text cannot link to another class if too much
   of it occurs in no other class. This removes texts that only share a passage or a template.

A cluster of near duplicates therefore costs about one comparison per text, and no link that could merge two classes
is skipped. Only texts that survive pruning but match nothing are compared with every block of their group.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from offerlake.llm.arrays import group_values, to_list_array
from offerlake.llm.exchange import (
    KeyExchange,
    KeyRequests,
    row_bytes,
    resolve_key_owners,
)
from offerlake.llm.probminhash import ROUNDING_TOLERANCE, Shingles
from offerlake.llm.words import to_utf8_bytes, apply_text_udf
from offerlake.operators.components import connected_components, relabel_nodes
from offerlake.operators.skew import broadcast_if_small, lookup_join
from offerlake.sources.scratch import materialize, materialize_with_count
from offerlake.sources.tables import unique_column_name

BLOCK_BYTES = 128 << 10

_LEADING_BLOCKS_GROWTH = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default banding misses 1 in 20,000 pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5


def _fingerprint() -> Column:
    return unhex(md5(to_utf8_bytes()))


def _row_key(doc_id: str, fingerprint: Column) -> Column:
    """Build a composite key that distinguishes documents even when ids are null or duplicated."""
    return struct(col(doc_id).alias("id"), fingerprint.alias("fingerprint"))


def _band_hashes(similarity: SimilarityConfig, texts: list[bytes]) -> dict:
    bands = Shingles(texts, similarity.shingle_words).bands(
        similarity.n_bands, similarity.band_size
    )
    return {
        "bands": to_list_array(bands.ravel(), np.full(len(texts), similarity.n_bands))
    }


class _ShingleOverlapShard:
    """Per-shard state for the key exchange that finds which shingles occur in multiple classes."""

    def __init__(self, width: int, rows: pa.Table):
        self.rows = rows
        self.shingles = Shingles(rows["text"].to_pylist(), width)
        self.distinct = group_values(self.shingles.keys)
        classes = rows["component"].to_numpy()[self.shingles.owners]
        self.questions = KeyRequests(
            self.distinct.keys, resolve_key_owners(self.distinct, classes)
        )

    def finish(self, is_shared: np.ndarray) -> pa.Table:
        weights = self.shingles.weights
        is_shared = is_shared[self.distinct.of_value]
        sums = map(
            self.shingles.per_text,
            (np.ones(len(weights)), weights, is_shared, weights * is_shared),
        )
        names = [
            "node",
            "component",
            "n_shingles",
            "weight",
            "n_shared",
            "shared_weight",
        ]
        return pa.table([self.rows["node"], self.rows["component"], *sums], names)


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could match another component in their bucket, with their current ``component``.

    A text can overlap a candidate only in its shared shingles, which limits both the matching fraction of the text
    and that of the bucket's shortest text. The two fractions bound the similarity as in ``Shingles.merge_classes``.
    """
    overlaps = KeyExchange(
        texts, partial(_ShingleOverlapShard, similarity.shingle_words)
    ).find_shared(
        "node long, component long, n_shingles double, weight double, n_shared double, shared_weight double"
    )
    threshold = similarity.threshold - ROUNDING_TOLERANCE
    own_fraction = expr("shared_weight / weight")
    candidates = members.drop("component").join(
        broadcast_if_small(overlaps.where(own_fraction >= threshold)), "node"
    )
    bucket_stats = candidates.groupBy("bucket").agg(
        expr("min(n_shingles) AS fewest_shingles"),
        expr("max(weight - n_shingles) AS most_repeats"),
    )
    other_fraction = expr(
        "least(1, (n_shared + most_repeats) / (fewest_shingles + most_repeats))"
    )
    with_stats = lookup_join(
        candidates, bucket_stats, ["bucket"], spread_by=["node"], how="inner"
    )
    return with_stats.where(
        1 / (1 / own_fraction + 1 / other_fraction - 1) >= threshold
    ).select(*members.columns)


def _with_bucket_anchor(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the bucket's largest component as ``anchor``."""
    with_counts = lookup_join(
        members, members.groupBy("component").count(), ["component"], spread_by=["node"]
    )
    buckets = with_counts.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("anchor"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    return lookup_join(
        members,
        buckets.where("is_mixed").drop("is_mixed"),
        ["bucket"],
        ["node"],
        how="inner",
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash each member to a ``block`` among its anchor group's ``n_blocks``, with the ``n_anchor_blocks`` first."""

    def n_blocks(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, col("n_bytes"))) / block_bytes),
            count_if(condition),
        )

    is_anchor = col("component") == col("anchor")
    node_hash = xxhash64("node")
    anchor_groups = members.drop("bucket").distinct().groupBy("anchor")
    block_counts = anchor_groups.agg(
        n_blocks(is_anchor).alias("n_anchor_blocks"),
        (n_blocks(is_anchor) + n_blocks(~is_anchor)).alias("n_blocks"),
    )
    non_anchor_block = col("n_anchor_blocks") + pmod(
        node_hash, expr("n_blocks - n_anchor_blocks")
    )
    block = when(is_anchor, pmod(node_hash, "n_anchor_blocks")).otherwise(
        non_anchor_block
    )
    return lookup_join(
        members, block_counts, ["anchor"], spread_by=["node"], how="inner"
    ).withColumn("block", block)


def _verify(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return edges connecting the components of similar texts in a tile."""
    before = tile["component"].to_numpy()
    after = Shingles(tile["text"].to_pylist(), similarity.shingle_words).merge_classes(
        before, similarity.threshold
    )
    return pa.table({"a": before[before != after], "b": after[before != after]})


def _links(
    assignments: DataFrame,
    texts: DataFrame,
    n_leading: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges by verifying each of the first ``n_leading`` blocks against every later non-anchor block."""

    def range_sql(start: str, end: str) -> str:
        return f"if({start} < {end}, sequence({start}, {end} - 1), array())"

    earlier = range_sql("0", f"least(block, {n_leading})")
    later = range_sql(
        "greatest(block + 1, n_anchor_blocks)", f"if(block < {n_leading}, n_blocks, 0)"
    )
    block_texts = texts.select("node", "text").join(
        broadcast_if_small(assignments.drop("bucket").distinct()), "node"
    )
    tiles = block_texts.withColumn(
        "partner", expr(f"explode(concat({earlier}, {later}))")
    ).selectExpr(
        "anchor",
        "least(block, partner) AS first",
        "greatest(block, partner) AS second",
        "component",
        "text",
    )
    by_tile = tiles.groupBy("anchor", "first", "second")
    return by_tile.applyInArrow(
        lambda tile: _verify(similarity, tile), "a long, b long"
    )


def _find_components(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return ``(node, component)`` for each distinct text that shares a bucket with another."""
    members = nodes.select(
        explode("bands").alias("bucket"),
        "node",
        "n_bytes",
        col("node").alias("component"),
    )
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members, n_members = materialize_with_count(
        lookup_join(members, shared, ["bucket"], ["node"], how="left_semi")
    )
    candidates = nodes.select("first_row", "node").join(
        members.hint("merge"), "node", "left_semi"
    )
    keyed = docs.select(
        _row_key("doc_id", _fingerprint()).alias("first_row"),
        to_utf8_bytes().alias("text"),
    )
    texts = keyed.join(broadcast_if_small(candidates), "first_row").dropDuplicates(
        ["first_row"]
    )
    texts = materialize(texts.select("node", "text"))
    labels = texts.selectExpr("node", "node AS component")
    n_leading = 1
    while n_members:
        assignments = _assign_blocks(_with_bucket_anchor(members), block_bytes)
        merged = connected_components(_links(assignments, texts, n_leading, similarity))
        labels = materialize(relabel_nodes(labels, "component", merged))

        pending = assignments.where(
            f"block >= {n_leading} AND n_blocks > {n_leading} + 1"
        ).select(*members.columns)
        pending, n_pending = materialize_with_count(pending)
        if not n_pending:
            break
        pending_labels = labels.join(pending.hint("merge"), "node", "left_semi")
        texts = materialize(
            texts.select("node", "text").join(
                broadcast_if_small(pending_labels), "node"
            )
        )
        members, n_members = materialize_with_count(
            _prune_candidates(pending, texts, similarity)
        )
        n_leading *= _LEADING_BLOCKS_GROWTH
    return labels


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id`` and ``fingerprint`` per row, and the ``leader`` row key and ``class_size`` per fingerprint."""
    bands = apply_text_udf(partial(_band_hashes, similarity), "bands: array<long>")[
        "bands"
    ]
    derived_columns = {
        "fingerprint": _fingerprint(),
        "n_bytes": row_bytes(),
        "bands": bands,
    }
    rows = materialize(
        docs.withColumns(derived_columns).select("doc_id", *derived_columns)
    )
    deduplicated = rows.groupBy("fingerprint", "n_bytes").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("n_copies"),
        any_value("bands").alias("bands"),
    )
    first_row = _row_key("first_id", col("fingerprint"))
    nodes = materialize(
        deduplicated.withColumns(
            {"first_row": first_row, "node": monotonically_increasing_id()}
        )
    )
    labels = _find_components(nodes, docs, similarity, block_bytes)

    linked = nodes.join(broadcast_if_small(labels), "node").select(
        "component", "fingerprint", "first_row", "n_copies"
    )
    leader = F.min(struct(col("first_row.id").isNull(), "first_row"))["first_row"]
    leaders = linked.groupBy("component").agg(
        leader.alias("leader"), F.sum("n_copies").alias("class_size")
    )
    linked = lookup_join(linked, leaders, ["component"], ["fingerprint"], how="inner")
    classes = nodes.join(
        linked.select("fingerprint", "leader", "class_size").hint("merge"),
        "fingerprint",
        "left",
    )
    classes = classes.select(
        "fingerprint",
        coalesce("leader", "first_row").alias("leader"),
        coalesce("class_size", "n_copies").alias("class_size"),
    )
    return rows.select("doc_id", "fingerprint"), classes


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents into classes of transitively linked exact and near duplicates.

    Words are split on ASCII whitespace. A text shorter than one shingle matches only texts with the same words, so
    null, empty and blank texts form one class. The similarity threshold is inclusive.

    Returns one row per input row with only these columns: ``doc_id``, ``class_id`` (the smallest id in the class,
    null only if all its ids are null) and ``class_size`` (the row count, including duplicate rows).
    """
    rows, classes = _cluster_documents(docs, similarity, block_bytes)
    clustered = lookup_join(
        rows, classes.where("class_size > 1"), ["fingerprint"], spread_by=["doc_id"]
    )
    return clustered.select(
        "doc_id",
        coalesce("leader.id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per class of ``near_duplicate_classes``, keeping all columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then arbitrarily.
    """
    key = unique_column_name("row", docs)
    _, classes = _cluster_documents(docs, similarity, block_bytes)
    leaders = classes.where("fingerprint = leader.fingerprint").select(
        col("leader").alias(key)
    )
    keyed = docs.withColumn(key, _row_key("doc_id", _fingerprint()))
    return (
        keyed.join(leaders.hint("merge"), key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )

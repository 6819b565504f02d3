"""Connected components: group rows that are linked directly or transitively.

Applies randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020) until no edges remain. This takes a logarithmic number of iterations, even on a path graph.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from offerlake.operators.skew import lookup_join
from offerlake.sources.scratch import materialize, materialize_with_count


def build_edges_by_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Link each node to the smallest node sharing its key, avoiding all-pairs edges. Expects a materialized ``df``."""
    key_stats = df.groupBy(key_col).agg(
        F.min(node_col).alias("_hub"), count("*").alias("_n_nodes")
    )
    hubs = key_stats.where("_n_nodes > 1").select(key_col, "_hub")
    return lookup_join(df, hubs, [key_col], spread_by=[node_col], how="inner").select(
        node_col, "_hub"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash that it can reach within a single batch of edges.

    Candidates include all direct neighbors. Running union-find on edges already local to a task saves most iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def find_root(node: tuple) -> tuple:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[parent]
            return node

        for batch in filter(len, batches):
            parents = {}
            for hash_a, a, hash_b, b in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(
                    (find_root((hash_a, a)), find_root((hash_b, b)))
                )
                parents[max_root] = min_root
            yield pa.record_batch(
                list(zip(*(node + find_root(node) for node in parents))),
                schema=batch.schema,
            )

    hashed_edges = edges.selectExpr(
        f"xxhash64({seed}, a) AS draw_a", "a", f"xxhash64({seed}, b) AS draw_b", "b"
    )
    roots_by_node = hashed_edges.mapInArrow(
        contract_partition, hashed_edges.schema
    ).groupBy(col("a").alias("node"))
    return roots_by_node.agg(F.min(struct("draw_b", "b"))["b"].alias("component"))


def relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabeled nodes unchanged."""
    joined = lookup_join(
        df, labels.toDF(node_col, "_label"), [node_col], spread_by=df.columns
    )
    return joined.withColumn(node_col, coalesce("_label", node_col)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another node in the two-column edge list ``edges``.

    Each component is labeled with an arbitrary member node. Every iteration is materialized to shared scratch
    storage to truncate lineage, so losing an executor recomputes at most part of one iteration.
    """
    edges, n_edges = materialize_with_count(_simplify_edges(edges.toDF("a", "b")))
    contractions = []
    while n_edges:
        representatives = materialize(
            _find_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges, n_edges = materialize_with_count(
            _simplify_edges(
                relabel_nodes(
                    relabel_nodes(edges, "a", representatives), "b", representatives
                )
            )
        )
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        labels = materialize(relabel_nodes(representatives, "component", labels))
    return labels


def assign_components(
    nodes: DataFrame, node_col: str, labels: DataFrame, weight: str | None = None
) -> DataFrame:
    """Add the ``leader`` and ``group_size`` of each node's component in ``labels`` to the materialized ``nodes``.

    The leader is the node with the highest ``weight``, with ties broken by smallest node ID. An unlabeled node
    forms a singleton component.
    """
    labels = labels.toDF(node_col, "component")
    if weight is None:
        members, leader = labels, F.min(node_col)
    else:
        members = labels.join(nodes, node_col)
        leader = F.min(struct(-col(weight), node_col))[node_col]
    component_stats = members.groupBy("component").agg(
        leader.alias("leader"), count("*").alias("group_size")
    )
    assignments = lookup_join(
        labels, component_stats, ["component"], spread_by=[node_col]
    ).drop("component")
    singleton_defaults = {
        "leader": coalesce("leader", node_col),
        "group_size": coalesce("group_size", lit(1)),
    }
    return nodes.join(assignments, node_col, "left").withColumns(singleton_defaults)

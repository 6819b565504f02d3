"""Helpers for reading shuffle metrics from a query's executed plan."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    n_rows: int


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute ``df`` and return the columns and row count of each shuffle."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan().executedPlan())
    return [
        ShuffleMetrics(
            list(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in nodes
        if node.nodeName() == "Exchange"
    ]

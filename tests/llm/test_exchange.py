"""Test key exchange results against an in-memory reference, with and without relays, and check per-task load."""

from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from offerlake.llm import exchange
from offerlake.llm.arrays import group_values, mix64
from offerlake.llm.exchange import (
    KeyExchange,
    KeyRequests,
    ShardingConfig,
    resolve_key_owners,
)
from tests.llm.corpus import collect_multiset

# Key 0 is a hot key (a third of the rows), keys 1 to 9 each have one owner, and the rest appear in one or two rows.
ROWS = [(0, n) for n in range(300)] + [(1 + n % 9, n % 9) for n in range(200)]
ROWS += [(-1 - n % 300, n % 150 if n % 2 else n) for n in range(400)]
SHARDINGS = {
    "direct": ShardingConfig(2500),
    "one relay": ShardingConfig(2500, 5),
    "two relays": ShardingConfig(2500, 3),
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [(*row, b"%d" % n) for n, row in enumerate(ROWS)],
        "key long, owner long, text binary",
    )


@pytest.fixture(scope="module")
def read_shard():
    class StubShardReader:
        def __init__(
            self, table: pa.Table, has_owners: bool = False, has_routes: bool = False
        ):
            self.rows = table
            self.keys = group_values(table["key"].to_numpy())
            owners = (
                resolve_key_owners(self.keys, table["owner"].to_numpy())
                if has_owners
                else None
            )
            self.questions = KeyRequests(
                self.keys.keys, owners, mix64(self.keys.keys) if has_routes else None
            )

        def finish(self, responses: np.ndarray) -> pa.Table:
            return self.rows.select(["key", "shard"]).append_column(
                "answer", pa.array(responses[self.keys.of_value])
            )

    return StubShardReader


@given(st.integers(0, 10**9), st.integers(2, 1000))
def test_shard_ids_use_minimum_digits_for_fan_out(n_shards, fan_out):
    n_digits, base = ShardingConfig(fan_out=fan_out).digits(n_shards)
    assert base <= fan_out and base**n_digits >= n_shards
    assert n_digits == 1 or fan_out ** (n_digits - 1) < n_shards


@pytest.mark.parametrize("sharding", SHARDINGS.values(), ids=SHARDINGS)
def test_finds_keys_with_multiple_owners(rows, read_shard, sharding):
    n_owners = Counter(key for key, _ in set(ROWS))
    key_exchange = KeyExchange(rows, partial(read_shard, has_owners=True), sharding)
    result_df = key_exchange.find_shared("key long, shard int, answer boolean")
    assert collect_multiset(result_df, "key", "answer") == Counter(
        (key, n_owners[key] > 1) for key, _ in ROWS
    )


@pytest.mark.parametrize("sharding", SHARDINGS.values(), ids=SHARDINGS)
def test_lookup_returns_matching_value_or_zero(spark, rows, read_shard, sharding):
    values_by_key = {key: 1000 + key for key in range(-200, 20, 2)}
    lookup_df = spark.createDataFrame(values_by_key.items(), "key long, number long")
    result_df = KeyExchange(rows, read_shard, sharding).look_up(
        lookup_df, "key long, shard int, answer long"
    )
    assert collect_multiset(result_df, "key", "answer") == Counter(
        (key, values_by_key.get(key, 0)) for key, _ in ROWS
    )


def test_task_count_scales_with_corpus_and_text_is_shuffled_once(rows, read_shard):
    result_df = KeyExchange(rows, read_shard, ShardingConfig(200)).find_shared(
        "key long, shard int, answer boolean"
    )
    with_task_df = result_df.withColumn("task", spark_partition_id())
    shards_per_task = Counter(
        task for task, _ in {(row.task, row.shard) for row in with_task_df.collect()}
    )
    assert len(shards_per_task) > 16 >= max(shards_per_task.values())
    plan = (
        with_task_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (3, 1)


def test_senders_per_task_do_not_exceed_fan_out(spark, rows, read_shard, monkeypatch):
    n_gathers = spark.sparkContext.accumulator(0)

    class GatheredSpy(exchange._Gathered):
        def __init__(self, requests: pa.Table):
            super().__init__(requests)
            assert len(requests) <= 5 and self.keys.sizes.max() <= 5
            n_gathers.add(1)

    monkeypatch.setattr(exchange, "_Gathered", GatheredSpy)
    key_exchange = KeyExchange(
        rows, partial(read_shard, has_routes=True), SHARDINGS["one relay"]
    )
    results = key_exchange.find_shared("key long, shard int, answer boolean").collect()
    shards_by_key = defaultdict(set)
    for row in results:
        shards_by_key[row.key].add(row.shard)
    assert len(results) == len(ROWS) and len(shards_by_key[0]) == 25
    assert all(row.answer == (len(shards_by_key[row.key]) > 1) for row in results)
    # Each relay gathers once to forward requests and once to return responses; each bucket gathers once to respond.
    assert n_gathers.value == 3 * 25

"""Join corpus-wide values for words or n-grams back to their documents, without exploding to a row per word.

Documents are hash-partitioned into shards of a few megabytes. A shard requests each of its distinct keys once,
however often the key occurs in it. Spark shuffles the requests, packed in arrays, to as many key buckets as there
are shards, and shuffles the responses back. Responses preserve request order, which the shard can recompute, so
neither positions nor document ids are shuffled with them: a request costs eight bytes per key.

With very many shards those arrays would shrink to single keys, and a hot key present in every shard would overload
its bucket. Fan-out and fan-in are therefore capped at ``fan_out``. Beyond that many shards, requests pass through
relays, each of which resolves one digit of the bucket id and deduplicates keys across its senders.
"""

from collections.abc import Callable
from functools import partial
from itertools import count
from math import ceil
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod

from offerlake.llm.arrays import (
    Groups,
    group_values,
    to_list_array,
    look_up,
    run_starts,
)
from offerlake.operators.skew import salt

MULTIPLE_OWNERS = -1

_ROW_OVERHEAD_BYTES = 64
_MIN_SHARD_BYTES = 64 << 10
_SHARDS_PER_TASK = 16
_REQUEST_SCHEMA = (
    "shard int, sender int, keys array<long>, owners array<long>, routes array<int>"
)
_RESPONSE_SCHEMA = "shard int, sender int, answers array<{}>"


class ShardingConfig(NamedTuple):
    """The target text size and maximum fan-out of a shard. A task needs about 30 times ``shard_bytes`` of memory.

    With the defaults, up to 192 GiB of text needs no relay, and up to 6 PiB needs one.
    """

    shard_bytes: int = 6 << 20
    fan_out: int = 1 << 15

    def digits(self, n_shards: int) -> tuple[int, int]:
        """Return the fewest digits that can address ``n_shards`` within the fan-out, and the smallest sufficient base."""
        if self.fan_out < 2:
            raise ValueError(f"The fan-out must be at least 2, got {self.fan_out}")
        n_digits = next(n for n in count(1) if self.fan_out**n >= n_shards)
        return n_digits, next(base for base in count(1) if base**n_digits >= n_shards)


def row_bytes() -> Column:
    """Estimate a row's size as the uncompressed size of ``text`` plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES


def corpus_bytes(docs: DataFrame) -> int:
    """Return the sum of ``row_bytes`` over all rows."""
    return docs.agg(F.sum(row_bytes())).collect()[0][0] or 0


class KeyRequests(NamedTuple):
    """A shard's distinct 64-bit keys in ascending order. Without ``owners``, the shard itself owns each key.

    ``routes`` is a second hash of the values behind the keys. It selects the bucket, and since keys are compared
    only within a task, it keeps the probability of a hash collision from growing with the corpus.
    """

    keys: np.ndarray
    owners: np.ndarray | None = None
    routes: np.ndarray | None = None


class Shard(Protocol):
    """An operator's state for the rows of one shard. Its key requests must not depend on row order."""

    questions: KeyRequests

    def finish(self, answers: np.ndarray) -> pa.Table:
        """Return the operator's result for the shard, given one response value per key."""


def resolve_key_owners(keys: Groups, owners: np.ndarray) -> np.ndarray:
    """Return the owner of each distinct key, or ``MULTIPLE_OWNERS`` if it has more than one."""
    key_owners = owners[keys.examples]
    key_owners[keys.of_value[owners != key_owners[keys.of_value]]] = MULTIPLE_OWNERS
    return key_owners


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _build_responses(requests: pa.Table, answers: np.ndarray) -> pa.Table:
    lengths = pc.list_value_length(requests["keys"]).to_numpy()
    return pa.table(
        {
            "shard": requests["sender"],
            "sender": requests["shard"],
            "answers": to_list_array(answers, lengths),
        }
    )


class _Gathered:
    """The requests received by a relay or bucket, grouped by key."""

    def __init__(self, requests: pa.Table):
        self.asked = requests
        self.keys = group_values(_flatten_to_numpy(requests["keys"]))
        owners = _flatten_to_numpy(requests["owners"])
        self.owners = resolve_key_owners(self.keys, owners) if len(owners) else None

    def tell_shared(self, is_shared_elsewhere: np.ndarray | bool = False) -> pa.Table:
        is_shared_locally = (
            self.keys.sizes > 1
            if self.owners is None
            else self.owners == MULTIPLE_OWNERS
        )
        return self.tell(is_shared_locally | is_shared_elsewhere)

    def tell(self, answers: np.ndarray) -> pa.Table:
        return _build_responses(self.asked, answers[self.keys.of_value])


class _RelayShard:
    """An intermediate shard that forwards other shards' requests and returns their responses."""

    def __init__(
        self, respond: Callable[[_Gathered, np.ndarray], pa.Table], requests: pa.Table
    ):
        grouped = _Gathered(requests.sort_by("sender"))
        routes = _flatten_to_numpy(grouped.asked["routes"])[
            grouped.keys.examples
        ].astype(np.int64)
        self.questions = KeyRequests(grouped.keys.keys, grouped.owners, routes)
        self.finish = partial(respond, grouped)


class _Hop(NamedTuple):
    """One routing step, after which a key's current shard id equals its bucket id modulo ``settled``."""

    read_shard: Callable[[pa.Table], Shard]
    n_buckets: int
    settled: int

    def _in_order(self, requests: KeyRequests) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort a shard's requests into send order, and their buckets in that order."""
        buckets = (requests.keys if requests.routes is None else requests.routes).view(
            np.int64
        ) % self.n_buckets
        buckets = buckets.astype(np.min_scalar_type(self.n_buckets))
        order = np.argsort(buckets % self.settled, kind="stable")
        return order, buckets[order]

    def ask(self, rows: pa.Table) -> pa.Table:
        requests = self.read_shard(rows).questions
        sender = rows["shard"][0].as_py()
        order, buckets = self._in_order(requests)
        starts = run_starts(buckets % self.settled)
        lengths = np.diff(starts, append=len(buckets))
        is_last_hop = self.settled == self.n_buckets
        null_owners, null_routes = (
            pa.nulls(len(starts), pa.list_(dtype)) for dtype in (pa.int64(), pa.int32())
        )
        return pa.table(
            {
                "shard": sender
                - sender % self.settled
                + buckets[starts].astype(np.int32) % self.settled,
                "sender": np.full(len(starts), sender, np.int32),
                "keys": to_list_array(requests.keys[order].view(np.int64), lengths),
                "owners": (
                    null_owners
                    if requests.owners is None
                    else to_list_array(requests.owners[order], lengths)
                ),
                "routes": (
                    null_routes
                    if is_last_hop
                    else to_list_array(buckets.astype(np.int32), lengths)
                ),
            }
        )

    def finish(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        shard = self.read_shard(rows)
        received = _flatten_to_numpy(responses.sort_by("sender")["answers"])
        in_key_order = np.empty_like(received)
        in_key_order[self._in_order(shard.questions)[0]] = received
        return shard.finish(in_key_order)


class KeyExchange:
    """One request-response round trip for ``rows``, which must have a binary ``text`` column."""

    def __init__(
        self,
        rows: DataFrame,
        read_shard: Callable[[pa.Table], Shard],
        sharding: ShardingConfig = ShardingConfig(),
    ):
        n_bytes = corpus_bytes(rows)
        n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(
            ceil(n_bytes / sharding.shard_bytes),
            min(n_tasks, n_bytes // _MIN_SHARD_BYTES),
        )
        self._n_hops, self._base = sharding.digits(n_shards)
        self._n_parts = self._base**self._n_hops
        self._read_shard = read_shard
        self._n_tasks = max(
            min(n_tasks, self._n_parts), ceil(self._n_parts / _SHARDS_PER_TASK)
        )
        self._rows = rows.withColumn(
            "shard", salt(rows.columns, self._n_parts).cast("int")
        )

    def find_shared(self, schema: str) -> DataFrame:
        """Call each shard's ``finish`` with a flag per key for whether it has multiple owners across the corpus."""
        response_schema = _RESPONSE_SCHEMA.format("boolean")

        def handle_requests(requests: DataFrame) -> DataFrame:
            return self._by_shard(requests).applyInArrow(
                lambda bucket: _Gathered(bucket).tell_shared(), response_schema
            )

        return self._round_trip(
            handle_requests, _Gathered.tell_shared, response_schema, schema
        )

    def look_up(self, table: DataFrame, schema: str) -> DataFrame:
        """Call each shard's ``finish`` with each key's value in a (key, number) lookup ``table``, or 0 if missing."""
        response_schema = _RESPONSE_SCHEMA.format("long")
        entries = table.toDF("key", "number").withColumn(
            "shard", pmod("key", lit(self._n_parts)).cast("int")
        )

        def look_up_in_bucket(requests: pa.Table, bucket_entries: pa.Table) -> pa.Table:
            bucket_entries = bucket_entries.sort_by("key")
            keys = bucket_entries["key"].to_numpy()
            values = bucket_entries["number"].to_numpy()
            return _build_responses(
                requests,
                look_up(keys, values, _flatten_to_numpy(requests["keys"]), default=0),
            )

        def handle_requests(requests: DataFrame) -> DataFrame:
            return (
                self._by_shard(requests)
                .cogroup(self._by_shard(entries))
                .applyInArrow(look_up_in_bucket, response_schema)
            )

        return self._round_trip(
            handle_requests, _Gathered.tell, response_schema, schema
        )

    def _by_shard(self, rows: DataFrame) -> GroupedData:
        """Repartition evenly and group by shard, exceeding the session's shuffle partitions if needed to cap shards per task."""
        return rows.repartitionById(self._n_tasks, "shard").groupBy("shard")

    def _round_trip(
        self,
        handle_requests: Callable,
        respond: Callable,
        response_schema: str,
        schema: str,
    ) -> DataFrame:
        """Run the exchange. Buckets build responses with ``handle_requests``, and relays return them with ``respond``."""

        def run_hop(
            rows: DataFrame, hop_no: int, read_shard: Callable, output_schema: str
        ) -> DataFrame:
            hop = _Hop(read_shard, self._n_parts, self._base**hop_no)
            # The request and finish steps reuse the same shuffle output.
            shards = self._by_shard(rows)
            requests = shards.applyInArrow(
                lambda shard: hop.ask(shard), _REQUEST_SCHEMA
            )
            is_last_hop = hop_no == self._n_hops
            responses = (
                handle_requests(requests)
                if is_last_hop
                else run_hop(
                    requests, hop_no + 1, partial(_RelayShard, respond), response_schema
                )
            )
            return shards.cogroup(self._by_shard(responses)).applyInArrow(
                lambda shard, received: hop.finish(shard, received), output_schema
            )

        return run_hop(self._rows, 1, self._read_shard, schema)

"""Substring deduplication: remove every passage that occurs more than once in the corpus.

Each sliding window of words gets two Rabin-Karp hashes. Windows are counted within each shard, then Spark shuffles
the distinct windows by hash to find duplicates across shards. Duplicate windows are merged into maximal intervals
and removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offerlake.llm.arrays import MIX_A, MIX_B, group_values, rabin_karp
from offerlake.llm.exchange import KeyExchange, KeyRequests, ShardingConfig
from offerlake.llm.words import SPANS_TYPE, TokenizedTexts, to_utf8_bytes

WINDOW_WORDS = 35


class _WindowShard:
    """The sliding word windows of one shard, grouped by hash."""

    def __init__(self, width: int, docs: pa.Table):
        self.width, self.doc_ids = width, docs["doc_id"]
        self.words = TokenizedTexts(docs["text"].to_pylist())
        word_hashes = self.words.hashes()
        self.starts = self.words.windows(width)
        self.windows = group_values(
            rabin_karp(word_hashes, self.starts, self.starts + width, MIX_A)
        )
        distinct_starts = self.starts[self.windows.examples]
        self.questions = KeyRequests(
            self.windows.keys,
            routes=rabin_karp(
                word_hashes, distinct_starts, distinct_starts + width, MIX_B
            ),
        )

    def finish(self, is_in_another_shard: np.ndarray) -> pa.Table:
        is_repeated = is_in_another_shard | (self.windows.sizes > 1)
        starts = self.starts[is_repeated[self.windows.of_value]]
        columns = [
            self.doc_ids,
            self.words.counts,
            *self.words.remove(starts, starts + self.width),
        ]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "spans", "text"])


def remove_repeats(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every window of ``width`` words that occurs more than once, within or across texts.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, so duplicate
    texts and rows lose all their words. Null texts, empty texts and texts under ``width`` words have nothing removed.

    Returns one row per input row, with only these columns: ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` as zero-based, end-exclusive word offsets, and the remaining ``text``, which is never null.
    """
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    deduplicated = KeyExchange(
        texts, partial(_WindowShard, width), sharding
    ).find_shared(
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
    )
    return deduplicated.withColumn("text", col("text").cast("string"))

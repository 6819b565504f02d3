"""Train the maximum-entropy language model on a corpus, and score documents with it.

Spark counts and ranks all words in a vocabulary table, which is never broadcast: shards of text look their words up
in it. Training is one pass over the text in a few rounds of parameter mixing (McDonald, Hall and Mann, NAACL 2010):
tasks take gradient steps from the same weights on their own documents, and Spark averages their weight deltas. Only
the fixed-size weights and the word classes are sent to every task. The size of the classes grows with the number of
distinct counts, not of words, and n tokens have fewer than sqrt(2 n) distinct counts.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from offerlake.llm.arrays import run_starts, argsort_hashes
from offerlake.llm.exchange import (
    KeyExchange,
    KeyRequests,
    ShardingConfig,
    corpus_bytes,
)
from offerlake.llm.maxent import (
    WIDTH,
    MaxentModel,
    Tokens,
    WordClasses,
    history_features,
)
from offerlake.llm.words import CHUNK_BYTES, chunks, each_value, to_utf8_bytes
from offerlake.operators.skew import salt
from offerlake.sources.scratch import materialize

HASH_BITS = 16
N_ROUNDS = 3
LEARNING_RATE = 0.1
TRAINER_BYTES = 48 << 20
FAN_IN = 1024

_N_WEIGHT_BLOCKS = 256
_COUNT_BATCH_TOKENS = 4 << 20
# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33


def _rank_vocabulary(counts: DataFrame) -> tuple[DataFrame, WordClasses]:
    """Return ``counts`` with each word's ``slot``, and the word classes. Each sorted partition numbers its own words."""
    sorted_counts = materialize(
        counts.orderBy("count", "key").withColumn("id", monotonically_increasing_id())
    )
    partition_col = shiftright("id", _ROW_BITS).cast("int")
    row_no_col = col("id") % (1 << _ROW_BITS)
    partition_sizes = Counter()
    n_words_by_count = Counter()
    for partition_id, count, n_words in (
        sorted_counts.groupBy(partition_col, "count").agg(F.count("*")).collect()
    ):
        partition_sizes[partition_id] += n_words
        n_words_by_count[count] += n_words
    first_slots = accumulate(
        (
            partition_sizes[partition_id]
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    return sorted_counts.select(
        "key",
        "count",
        (lit(list(first_slots))[partition_col] + row_no_col).alias("slot"),
    ), WordClasses(n_words_by_count)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` is a materialized table of each training token's ``key``, ``count`` and ``slot``."""

    maxent: MaxentModel
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int

    def save(self, folder: str) -> None:
        """Write the model as two Parquet tables in ``folder``, which must not already contain a model."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        blocks = [
            block.astype("<f4").tobytes()
            for block in np.split(self.maxent.weights, _N_WEIGHT_BLOCKS)
        ]
        weights = pa.table({"block": np.arange(len(blocks)), "weights": blocks})
        self.vocabulary.sparkSession.createDataFrame(weights).write.parquet(
            f"{folder}/weights"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by ``save``. Its vocabulary remains backed by the files in ``folder``."""
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        n_words_by_count = dict(vocabulary.groupBy("count").agg(F.count("*")).collect())
        n_tokens = sum(count * n_words for count, n_words in n_words_by_count.items())
        n_distinct = sum(n_words_by_count.values())
        blocks = sorted(spark.read.parquet(f"{folder}/weights").collect())
        weights = np.frombuffer(
            b"".join(block.weights for block in blocks), "<f4"
        ).reshape(-1, WIDTH)
        return cls(
            MaxentModel(WordClasses(n_words_by_count), weights),
            vocabulary,
            n_tokens,
            n_distinct,
        )


def _token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    return map(
        Tokens,
        chunks(
            (text for batch in batches for text in each_value(batch["text"])),
            CHUNK_BYTES,
        ),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys in chunks(
        (tokens.keys for tokens in _token_chunks(batches)), _COUNT_BATCH_TOKENS
    ):
        yield pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)), ["key", "count"]
        )


class _WordShard:
    """One shard's tokens and the key requests that look up their vocabulary slots."""

    def __init__(self, docs: pa.Table):
        self.tokens = Tokens(docs["text"].to_pylist())
        keys = np.sort(self.tokens.keys)
        self._starts = run_starts(keys)
        self.questions = KeyRequests(keys[self._starts])

    def question_nos(self) -> np.ndarray:
        """Return the index of each token's key among the requested keys."""
        key_indices = np.empty(len(self.tokens.keys), np.int32)
        key_counts = np.diff(self._starts, append=len(key_indices))
        key_indices[argsort_hashes(self.tokens.keys)] = np.repeat(
            np.arange(len(key_counts), dtype=np.int32), key_counts
        )
        return key_indices


class _TrainingShard(_WordShard):
    """Encodes texts as packed slots, sorting the documents so that training does not depend on shuffle order."""

    def __init__(self, slot_type: np.dtype, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        super().__init__(docs)
        self.slot_type = slot_type
        self.round_nos = docs["round_no"]

    def finish(self, slots: np.ndarray) -> pa.Table:
        encoded_texts = np.split(
            slots.astype(self.slot_type)[self.question_nos()], self.tokens.firsts[1:]
        )
        return pa.table(
            {
                "round_no": self.round_nos,
                "slots": [text.tobytes() for text in encoded_texts],
            }
        )


_DELTA_SCHEMA = "block int, n_tokens long, change binary"
# Means use higher precision than the trainers' deltas, so that rounding error does not accumulate in tree aggregation.
_CHANGE_TYPE, _MEAN_TYPE = np.float16, np.float32


def _build_delta_batch(
    block_nos: list[int], n_tokens: list[int], deltas: list[np.ndarray], kind: type
) -> pa.RecordBatch:
    packed = pa.array([delta.astype(kind).tobytes() for delta in deltas], pa.binary())
    return pa.record_batch(
        {
            "block": pa.array(block_nos, pa.int32()),
            "n_tokens": n_tokens,
            "change": packed,
        }
    )


def _train_task(
    start: MaxentModel, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one partition's documents and yield the weight deltas, split into blocks."""
    model = start.copy()
    update_counts = np.zeros(len(start.weights), int)
    n_tokens = 0
    slot_type = start.classes.slot_type
    for encoded_texts in chunks(
        (text for batch in batches for text in each_value(batch["slots"])), CHUNK_BYTES
    ):
        slots = np.frombuffer(b"".join(encoded_texts), slot_type).astype(np.int64)
        lengths = np.array([len(text) for text in encoded_texts]) // slot_type.itemsize
        model.learn(history_features(slots, lengths), slots, rate, update_counts)
        n_tokens += len(slots)
    if n_tokens:
        deltas = np.split(model.weights - start.weights, _N_WEIGHT_BLOCKS)
        yield _build_delta_batch(
            list(range(len(deltas))), [n_tokens] * len(deltas), deltas, _CHANGE_TYPE
        )


def _average_blocks(
    kind: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each block's mean delta, weighted by token count, in a single streaming pass."""
    weighted_sums, token_counts = {}, {}
    for batch in batches:
        for block_no, n_tokens, delta in zip(*map(each_value, batch.columns)):
            weighted_sums[block_no] = weighted_sums.get(
                block_no, 0
            ) + n_tokens * np.frombuffer(delta, kind).astype(np.float64)
            token_counts[block_no] = token_counts.get(block_no, 0) + n_tokens
    if weighted_sums:
        yield _build_delta_batch(
            list(weighted_sums),
            list(token_counts.values()),
            [
                weighted_sums[block_no] / token_counts[block_no]
                for block_no in weighted_sums
            ],
            _MEAN_TYPE,
        )


def _tree_average_deltas(deltas: DataFrame, n_trainers: int, fan_in: int) -> DataFrame:
    """Average the deltas to one row per block by tree aggregation, in groups of about ``fan_in`` deltas per block."""
    n_groups, dtype = n_trainers, _CHANGE_TYPE
    while (n_groups := ceil(n_groups / max(fan_in, 2))) > 1:
        grouped = deltas.withColumn(
            "group", spark_partition_id() % n_groups
        ).repartition("block", "group")
        deltas = grouped.drop("group").mapInArrow(
            partial(_average_blocks, dtype), _DELTA_SCHEMA
        )
        dtype = _MEAN_TYPE
    return deltas.repartition("block").mapInArrow(
        partial(_average_blocks, dtype), _DELTA_SCHEMA
    )


def train_language_model(
    docs: DataFrame,
    hash_bits: int = HASH_BITS,
    n_rounds: int = N_ROUNDS,
    rate: float = LEARNING_RATE,
    trainer_bytes: int = TRAINER_BYTES,
    fan_in: int = FAN_IN,
) -> LanguageModel:
    """Train a model on every token of ``docs``, with ``2**hash_bits`` rows of weights, which must be at least 256.

    Each task in a round trains on about ``trainer_bytes`` of text. A null text is a single end token, duplicate rows
    count each time, and an empty table gives a model that treats every word as the same out-of-vocabulary token.
    """
    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "key long, count long"
    )
    vocabulary, classes = _rank_vocabulary(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    n_tokens = classes.total_mass - classes.n_slots
    n_distinct = classes.n_slots - 1

    texts_with_round = texts.withColumn("round_no", salt(texts.columns, n_rounds))
    sharding = ShardingConfig(min(ShardingConfig().shard_bytes, trainer_bytes))
    exchange = KeyExchange(
        texts_with_round, partial(_TrainingShard, classes.slot_type), sharding
    )
    encoded = materialize(
        exchange.look_up(
            vocabulary.select("key", "slot"), "round_no long, slots binary"
        )
    )

    model = MaxentModel(classes, np.zeros((1 << hash_bits, WIDTH), np.float32))
    weight_blocks = model.weights.reshape(_N_WEIGHT_BLOCKS, -1)
    n_trainers = max(2, ceil(corpus_bytes(texts) / n_rounds / trainer_bytes))
    for round_no in range(n_rounds):
        round_docs = (
            encoded.where(col("round_no") == round_no)
            .select("slots")
            .coalesce(n_trainers)
        )
        # Trainers return only deltas, so their initial weights need no more precision than the deltas have.
        initial_model = MaxentModel(classes, model.weights.astype(_CHANGE_TYPE))
        deltas = round_docs.mapInArrow(
            partial(_train_task, initial_model, rate / sqrt(1 + round_no)),
            _DELTA_SCHEMA,
        )
        for block_no, _, delta in _tree_average_deltas(
            deltas, n_trainers, fan_in
        ).collect():
            weight_blocks[block_no] += np.frombuffer(delta, _MEAN_TYPE)
    return LanguageModel(model, vocabulary, n_tokens, n_distinct)


class _ScoringShard(_WordShard):
    """Computes token counts and scores for the texts of one shard."""

    def __init__(self, model: MaxentModel, docs: pa.Table):
        super().__init__(docs)
        self.model, self.doc_ids = model, docs["doc_id"]

    def finish(self, distinct_slots: np.ndarray) -> pa.Table:
        tokens = self.tokens
        key_indices = self.question_nos()
        classes = self.model.classes
        slots = distinct_slots[key_indices]
        counts = classes.counts(distinct_slots)
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_tokens": tokens.counts,
                "n_known": tokens.per_text(np.sign(slots)),
                "base_score": tokens.per_text(
                    np.log10((counts + 1) / classes.total_mass)[key_indices]
                ),
                "score": tokens.per_text(
                    self.model.log10_probabilities(
                        history_features(slots, tokens.counts), slots
                    )
                ),
            }
        )


def score_texts(
    docs: DataFrame, model: LanguageModel, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Compute the log10 probability of each text, tokenized on ASCII whitespace with one end token appended.

    Returns one row per input row, with only these columns: ``doc_id``; ``n_tokens``, which is 1 for a null or empty
    text; ``n_known``, the tokens seen in training; ``base_score`` from the add-one smoothed unigram model; and ``score``.
    """
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    return KeyExchange(texts, partial(_ScoringShard, model.maxent), sharding).look_up(
        model.vocabulary.select("key", "slot"),
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )

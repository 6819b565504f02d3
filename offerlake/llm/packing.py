"""Pack documents, in order, into training sequences of bounded length.

Cutting the token stream at fixed lengths breaks sentences, while cutting only between documents needs a lot of
padding. Dynamic programming finds the cuts that minimize padding plus penalties. A sequence's cost splits into a start
term and an end term, so the best feasible start is a sliding-window minimum, tracked with a monotonic queue.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from offerlake.llm.arrays import offsets, concat_ranges
from offerlake.llm.exchange import corpus_bytes
from offerlake.llm.tokenizing import EncodedTexts, build_text_encoder
from offerlake.llm.words import CHUNK_BYTES, chunks, iter_rows, to_utf8_bytes

SHARD_BYTES = 32 << 20

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, sequence_length long, "
    "token_ids binary"
)
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_RUN_TOKENS = 2 << 20
_SAMPLES_PER_SHARD, _MAX_SAMPLES = 1000, 4_000_000


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length, end-of-document token id, and cut penalties measured in padding tokens.

    Cuts between documents have no penalty. A sentence can be split only if it is longer than ``long_sentence`` or
    ``max_length`` tokens, and then only at every ``step``-th token.
    """

    max_length: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    inner_penalty: int = 64
    long_sentence: int = 256
    step: int = 16

    def candidates(
        self, doc_ends: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate cut positions, from 0 to the end of the token stream, and their penalties."""
        bounds = np.sort(np.concatenate(([0], doc_ends, sentence_ends)))
        lengths = np.diff(bounds)
        step = min(self.step, self.max_length)
        n_inner = np.where(
            lengths > min(self.long_sentence, self.max_length), (lengths - 1) // step, 0
        )
        penalties = np.full(doc_ends[-1] + 1, -1, np.int32)
        penalties[
            np.repeat(bounds[:-1], n_inner) + step * concat_ranges(1, n_inner)
        ] = self.inner_penalty
        penalties[sentence_ends] = self.sentence_penalty
        penalties[doc_ends] = penalties[0] = 0
        positions = np.flatnonzero(penalties >= 0)
        return positions, penalties[positions]


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return the minimum-cost cuts from the first to the last of ``positions``, at most ``max_length`` apart.

    Padding is total sequence capacity minus the token count, which is fixed. The cost is therefore ``max_length``
    per sequence plus the cut penalties. Ties are broken by preferring later cuts.
    """
    queue = deque([(0, positions[0], None)])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while position - queue[0][1] > max_length:
            queue.popleft()
        best_start = queue[0]
        cost = best_start[0] + max_length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, best_start))
    cuts, cut = [], queue[-1]
    while cut:
        _, position, cut = cut
        cuts.append(position)
    return cuts[::-1]


def _pack_run(
    doc_ids: pa.Array,
    parts: list[EncodedTexts],
    packing: PackingConfig,
    first_sequence: int,
) -> pa.RecordBatch:
    """Pack a run of consecutive documents and return one row per document piece."""
    part_offsets = offsets([len(part.ids) for part in parts])
    text_ends = np.concatenate(
        [part.text_ends + offset for part, offset in zip(parts, part_offsets)]
    )
    sentence_ends = np.concatenate(
        [part.sentence_ends + offset for part, offset in zip(parts, part_offsets)]
    )
    token_ids = np.insert(
        np.concatenate([part.ids for part in parts], dtype="<u4"),
        text_ends,
        packing.end_id,
    )
    doc_bounds = np.append(0, text_ends + np.arange(1, len(text_ends) + 1))
    # A document's last sentence includes the end-of-document token.
    n_docs_before = np.searchsorted(text_ends, sentence_ends)
    sentence_ends = (sentence_ends + n_docs_before)[
        sentence_ends < text_ends[n_docs_before]
    ]

    positions, penalties = packing.candidates(doc_bounds[1:], sentence_ends)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), packing.max_length)
    )
    piece_bounds = np.union1d(cuts, doc_bounds)
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, piece_bounds[:-1], "right") - 1
        for bounds in (doc_bounds, cuts)
    )
    buffers = [
        None,
        pa.py_buffer((token_ids.itemsize * piece_bounds).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": piece_bounds[:-1] - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence + sequence_idx,
            "offset": piece_bounds[:-1] - cuts[sequence_idx],
            "sequence_length": np.diff(cuts)[sequence_idx],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def _pack_shard(
    definition: str, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = build_text_encoder(definition)
    n_sequences = 0
    rows = iter_rows(batches)
    columns = (zip(*chunk) for chunk in chunks(rows, size=lambda row: len(row[-1])))
    encoded = (
        (shards[0], doc_ids, encode(texts)) for shards, doc_ids, texts in columns
    )
    for run in chunks(encoded, _RUN_TOKENS, size=lambda chunk: len(chunk[-1].ids)):
        shards, doc_ids, parts = zip(*run)
        doc_ids = pa.array(
            [doc_id for chunk in doc_ids for doc_id in chunk], pa.int64()
        )
        pieces = _pack_run(
            doc_ids, parts, packing, first_sequence=(shards[0] << 32) + n_sequences
        )
        n_sequences += np.count_nonzero(pieces["offset"].to_numpy() == 0)
        yield pieces


def _range_partition_by_bytes(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition by id into sorted shards of similar byte size, returning ``shard``, ``doc_id`` and ``text``.

    Spark's built-in range partitioning balances rows rather than bytes, and samples different bounds on every run.
    """
    n_bytes = corpus_bytes(texts)
    n_shards = max(1, ceil(n_bytes / shard_bytes))
    bytes_per_sample = max(
        1, n_bytes // min(n_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLES)
    )
    sort_key = coalesce("doc_id", xxhash64("text"))
    is_sampled = pmod(xxhash64(sort_key), lit(bytes_per_sample)) <= octet_length("text")
    sample = np.sort(
        texts.where(is_sampled).select(sort_key).distinct().toArrow()[0].to_numpy()
    )
    bounds = (
        sample[len(sample) * np.arange(1, n_shards) // n_shards]
        if len(sample)
        else sample
    )

    @arrow_udf("int")
    def assign_shard(sort_keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, sort_keys, "right"), pa.int32())

    sharded = texts.select(assign_shard(sort_key).alias("shard"), "doc_id", "text")
    return sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        sort_key, "text"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    packing: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences in ``doc_id`` order. The result is deterministic.

    Cuts are optimal within each run of about two million tokens, so run boundaries leave at most one sequence in
    500 underfilled. A null or empty text becomes a single end token. Rows with duplicate ids are all packed, ordered
    by text, and rows with a null id use a hash of their text as the sort key.

    Returns one row per document piece with only these columns: ``doc_id``, the piece's ``start`` and ``length``
    within a document of ``doc_tokens`` tokens, an ascending ``sequence_id``, the piece's ``offset`` within a sequence
    of ``sequence_length`` tokens, and its ``token_ids`` as little-endian 32-bit integers.

    If the session has no Arrow batch size limit, a small one is set to leave task memory for the tokenizer.
    """
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, str(CHUNK_BYTES)))
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return _range_partition_by_bytes(texts, shard_bytes).mapInArrow(
        partial(_pack_shard, definition, packing), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, max_length: int = PackingConfig.max_length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces from ``pack_documents`` into training rows. A sequence has at most one piece per token.

    Each sequence is padded to ``max_length``, unless its length is a power of two and it can be batched as is.

    Returns ``sequence_id``, the unpadded ``sequence_length``, the padded ``token_ids``, and the pieces' start
    ``offsets`` and ``doc_ids`` for building attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    tokens = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded_length = when(
        bit_count("sequence_length") == 1, col("sequence_length")
    ).otherwise(max_length)
    pad_bytes = np.array(pad_id, "<u4").tobytes()
    n_bytes = len(pad_bytes) * greatest(padded_length, "sequence_length").cast("int")
    return (
        pieces.groupBy("sequence_id", "sequence_length")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            "sequence_length",
            rpad(tokens, n_bytes, lit(pad_bytes)).alias("token_ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )

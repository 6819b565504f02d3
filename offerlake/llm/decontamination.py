"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index of the shard of documents that it is reading, searches it for every benchmark
n-gram, locates the matches and merges them into spans. Documents are never shuffled. The benchmark is sent
to the tasks in blocks sized by bytes, with one pass over the documents per block.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_union, col, sort_array

from offerlake.llm.arrays import (
    group_values,
    to_list_array,
    look_up,
    offsets,
    concat_ranges,
)
from offerlake.llm.exchange import corpus_bytes
from offerlake.llm.fm_index import FMIndex
from offerlake.llm.words import (
    NON_ALPHANUMERIC,
    SPANS_TYPE,
    TokenizedTexts,
    to_utf8_bytes,
    apply_text_udf,
)
from offerlake.operators.skew import salt
from offerlake.sources.scratch import materialize
from offerlake.sources.tables import unique_column_name

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_TEXT_END, _FIRST_WORD = 1, 2
_SEARCH_RESULT_SCHEMA = (
    f"n_words: long, n_hit: long, spans: {SPANS_TYPE}, clean_text: binary"
)


class _BenchmarkNgrams:
    """The word n-grams of a block of benchmark items."""

    def __init__(self, items: pa.Table, width: int):
        words = TokenizedTexts(items["text"].to_pylist(), NON_ALPHANUMERIC)
        item_indices, starts, ends = words.shingles(width)
        self.hashes = words.hashes(lower=True)
        self.item_ids = items["item_id"].combine_chunks()
        self.items, self.starts, self.ends = (
            array[ends > starts].astype(np.int32)
            for array in (item_indices, starts, ends)
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, width: int, block_bytes: int
) -> Iterator[_BenchmarkNgrams]:
    items = materialize(
        benchmark.select("item_id", to_utf8_bytes().alias("text")).distinct()
    )
    n_blocks = max(1, ceil(corpus_bytes(items) / block_bytes))
    for block_no in range(n_blocks):
        yield _BenchmarkNgrams(
            items.where(salt(items.columns, n_blocks) == block_no).toArrow(), width
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(group_values(left.astype(np.int64) << 32 | right).keys, 1 << 32)


def _find_occurrences(
    words: TokenizedTexts, phrases: _BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the start and end word offsets of every n-gram match in a shard, and the matched item ids per text."""
    vocabulary = group_values(words.hashes(lower=True))
    index = FMIndex(
        np.insert(vocabulary.of_value + _FIRST_WORD, words.bounds[1:], _TEXT_END)
    )

    symbols = look_up(
        vocabulary.keys,
        _FIRST_WORD + np.arange(len(vocabulary.keys)),
        phrases.hashes,
        default=0,
    )
    oov_prefix_sums = offsets(symbols == 0)
    candidates = np.flatnonzero(
        oov_prefix_sums[phrases.starts] == oov_prefix_sums[phrases.ends]
    )
    first_rows, n_rows = index.search(
        symbols, phrases.starts[candidates], phrases.ends[candidates]
    )
    matched, first_rows, n_rows = (
        array[n_rows > 0] for array in (candidates, first_rows, n_rows)
    )

    # Deduplicate the n-grams so that one shared by many items is located only once.
    lengths = phrases.ends[matched] - phrases.starts[matched]
    ngram_groups = group_values(first_rows << 32 | lengths)
    ngram_indices = np.repeat(
        np.arange(len(ngram_groups.keys)), n_rows[ngram_groups.examples]
    )
    positions = index.locate(
        concat_ranges(first_rows[ngram_groups.examples], n_rows[ngram_groups.examples])
    )
    text_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    starts = positions - text_indices

    source_ngrams, source_items = _distinct_pairs(
        ngram_groups.of_value, phrases.items[matched]
    )
    items_per_ngram = np.bincount(source_ngrams, minlength=len(ngram_groups.keys))
    hit_texts, hit_ngrams = _distinct_pairs(text_indices, ngram_indices)
    hit_items = source_items[
        concat_ranges(offsets(items_per_ngram)[hit_ngrams], items_per_ngram[hit_ngrams])
    ]
    hit_texts, hit_items = _distinct_pairs(
        np.repeat(hit_texts, items_per_ngram[hit_ngrams]), hit_items
    )
    item_ids = to_list_array(
        phrases.item_ids.take(hit_items),
        np.bincount(hit_texts, minlength=words.n_texts),
    )
    return starts, starts + lengths[ngram_groups.examples][ngram_indices], item_ids


def _search_shard(
    phrases: _BenchmarkNgrams, texts: list[bytes], earlier_spans: pa.ListArray
) -> dict:
    words = TokenizedTexts(texts, NON_ALPHANUMERIC)
    starts, ends, item_ids = _find_occurrences(words, phrases)
    flat_earlier_spans = earlier_spans.flatten()
    text_offsets = np.repeat(words.bounds[:-1], earlier_spans.value_lengths())
    n_hit, spans, clean_texts = words.remove(
        np.append(starts, text_offsets + flat_earlier_spans.field("start").to_numpy()),
        np.append(ends, text_offsets + flat_earlier_spans.field("end").to_numpy()),
    )
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "spans": spans,
        "clean_text": clean_texts,
        "item_ids": item_ids,
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the n-grams of ``width`` words that each text shares with a ``benchmark`` item (item_id, text).

    Shorter items are matched in full, and items without words are skipped. Words are runs of ASCII letters, digits
    and any non-ASCII characters, with A to Z lowercased; a null text has no words.

    Returns one row per row of ``docs``, with these columns added or replaced: ``n_words``; ``n_hit``, the number of
    matched words; their merged ``spans`` as zero-based, end-exclusive word offsets; ``clean_text``, the text with
    those spans removed; and the sorted, distinct ``item_ids`` of the matched items, which may be numbers or strings.
    An item with a null id still matches but is not listed.
    """
    temp_col_name = unique_column_name("findings", docs)
    ids_type = f"array<{dict(benchmark.dtypes)['item_id']}>"
    result_schema = f"{_SEARCH_RESULT_SCHEMA}, item_ids: {ids_type}"
    result = col(temp_col_name)
    spans = F.array().cast(SPANS_TYPE)
    item_ids = F.array().cast(ids_type)
    for block_no, phrases in enumerate(
        _iter_benchmark_blocks(benchmark, width, block_bytes)
    ):
        search_expr = apply_text_udf(
            partial(_search_shard, phrases), result_schema, spans, max_bytes=shard_bytes
        )
        output_columns = {
            "n_words": result["n_words"],
            "n_hit": result["n_hit"],
            "spans": result["spans"],
            "clean_text": result["clean_text"].cast("string"),
            "item_ids": sort_array(
                array_union(item_ids, array_compact(result["item_ids"]))
            ),
        }
        docs = (
            (materialize(docs) if block_no else docs)
            .withColumn(temp_col_name, search_expr)
            .withColumns(output_columns)
            .drop(temp_col_name)
        )
        spans = col("spans")
        item_ids = col("item_ids")
    return docs

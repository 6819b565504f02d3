"""Vectorized word tokenization using UTF-8 byte offsets, and helpers for Arrow UDFs over text columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from offerlake.llm.arrays import hash_spans, to_list_array, offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Target amount of text a task processes at once, regardless of Spark's batch size. Longer texts are not split.
CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 1024


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty. Binary lets invalid UTF-8 reach Python."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def each_value(column: pa.Array) -> Iterator:
    """Iterate over an Arrow column's values without copying them all at once."""
    return (value.as_py() for value in column)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over the rows of Arrow record batches as tuples."""
    return (row for batch in batches for row in zip(*map(each_value, batch.columns)))


def chunks[T](
    rows: Iterable[T], max_bytes: int = CHUNK_BYTES, size: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield chunks of consecutive rows, flushing once a chunk reaches ``max_bytes`` or ``max_bytes / 1024`` rows."""
    chunk, n_bytes = [], 0
    for row in rows:
        chunk.append(row)
        n_bytes += size(row)
        if n_bytes >= max_bytes or len(chunk) * _BYTES_PER_ROW >= max_bytes:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def apply_text_udf(
    func: Callable[..., dict],
    fields: str,
    *extra_cols: Column,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text`` and the matching rows of ``extra_cols``, returning a struct of ``fields``."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results, row_offset = [], 0
        for texts in chunks(each_value(columns[0]), max_bytes):
            extra_slices = (
                column.slice(row_offset, len(texts)) for column in columns[1:]
            )
            results.append(
                pa.record_batch(func(texts, *extra_slices)).to_struct_array()
            )
            row_offset += len(texts)
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so predicate pushdown on one field does not evaluate it a second time.
    return arrow_udf(process_batch, f"struct<{fields}>").asNondeterministic()(
        to_utf8_bytes(), *extra_cols
    )


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-element boolean mask marking the bytes in ``byte_values``."""
    return np.isin(np.arange(256), np.frombuffer(byte_values, np.uint8))


class TokenizedTexts:
    """A batch of texts split into words on ``separators``, with words indexed consecutively across texts.

    ``data`` holds the texts at the offsets in ``text_starts``, each between two newlines. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        self.n_texts = len(texts)
        self.data = b"\n".join([b"", *texts, b" " * 7])
        self.text_starts = 1 + offsets([len(text) + 1 for text in texts])
        is_separator = np.frombuffer(
            self.data.translate(build_byte_mask(separators).tobytes()), bool
        )
        transitions = np.flatnonzero(is_separator[1:] != is_separator[:-1])
        self.starts = transitions[::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Hash each word, lowercasing ASCII letters first if ``lower`` is set."""
        return hash_spans(
            self.data.lower() if lower else self.data, self.starts, self.ends
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(self.n_texts, dtype=np.int32), self.counts)

    def windows(self, width: int) -> np.ndarray:
        """Return the starting word index of each sliding window of ``width`` words within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's text index, start and end. A text under ``width`` words, even if empty, is one shingle."""
        n_shingles = np.maximum(self.counts - width + 1, 1)
        text_ids = np.repeat(np.arange(self.n_texts), n_shingles)
        starts = concat_ranges(self.bounds[:-1], n_shingles)
        return text_ids, starts, starts + np.minimum(self.counts, width)[text_ids]

    def remove(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Remove word spans and return each text's removed word count, merged spans and remaining bytes.

        Separators after a merged span are removed up to the next word or line end. All other bytes are preserved.
        """
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_ids = np.searchsorted(self.bounds, starts, "right") - 1
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (text_ids[1:] != text_ids[:-1])
        text_ids = text_ids[is_new_span]
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]

        retained_parts = [[] for _ in range(self.n_texts)]
        cursors = self.text_starts[:-1].tolist()
        next_starts = np.append(self.starts, len(self.data))[ends]
        for text_id, span_start, span_end, next_start in zip(
            text_ids, self.starts[starts], self.ends[ends - 1], next_starts
        ):
            retained_parts[text_id].append(self.data[cursors[text_id] : span_start])
            line_end = self.data.find(b"\n", span_end, next_start)
            cursors[text_id] = next_start if line_end < 0 else line_end
        tails = (
            self.data[start : end - 1]
            for start, end in zip(cursors, self.text_starts[1:])
        )

        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[text_ids], ends - self.bounds[text_ids]],
            ["start", "end"],
        )
        return (
            np.bincount(text_ids, ends - starts, self.n_texts).astype(np.int64),
            to_list_array(spans, np.bincount(text_ids, minlength=self.n_texts)),
            pa.array(
                [
                    b"".join([*parts, tail])
                    for parts, tail in zip(retained_parts, tails)
                ],
                pa.binary(),
            ),
        )

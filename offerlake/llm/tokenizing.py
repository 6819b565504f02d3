"""Batch-encode texts into token ids and sentence boundaries using a Hugging Face ``tokenizers`` definition."""

import re
import string
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
from tokenizers import AddedToken, Tokenizer

from offerlake.llm.arrays import (
    group_values,
    hash_spans,
    look_up,
    offsets,
    concat_ranges,
)
from offerlake.llm.words import TokenizedTexts, build_byte_mask

_IS_LETTER = build_byte_mask(string.ascii_letters.encode())
_IS_STOP = build_byte_mask(b".,")
_ENDS_SENTENCE = build_byte_mask(b".!?")
_ENDS_LINE = build_byte_mask(b"\r\n")
_SENTENCE_END_PATTERN = re.compile(r"[.!?](?=\s)|\S(?=[\r\n])")

_PROBE_TEXT = "One two,  three.\nFour\tfive's 67 é."
_WORDS_PER_CALL = 512


class EncodedTexts(NamedTuple):
    """The concatenated token ``ids`` of a batch of texts, with the end offset of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_full_texts(tokenizer: Tokenizer, texts: Sequence[bytes]) -> EncodedTexts:
    ids, text_ends, sentence_ends = [], [], []
    for text in (text.decode(errors="replace") for text in texts):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        char_ends = [match.end() for match in _SENTENCE_END_PATTERN.finditer(text)]
        sentence_ends.append(
            len(ids)
            + np.searchsorted([end for _, end in encoding.offsets], char_ends, "right")
        )
        ids += encoding.ids
        text_ends.append(len(ids))
    return EncodedTexts(
        np.array(ids, np.uint32), np.array(text_ends), np.concatenate(sentence_ends)
    )


class _CachedWordEncoder:
    """Encodes each distinct word once per task. Requires a tokenizer that splits on whitespace and discards it."""

    def __init__(self, tokenizer: Tokenizer):
        # Words never contain a newline, so it can serve as a separator token marking the end of each word's ids.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._separator = tokenizer.token_to_id("\n")
        self._keys = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)
        self._ids = np.empty(0, np.min_scalar_type(tokenizer.get_vocab_size()))
        self._bounds = np.zeros(1, np.int64)

    def _add(self, keys: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Encode and cache new words, and return their cache entry indices. ``keys`` must be in ascending order."""
        chunks = (
            b"\n".join([*batch, b""]).decode(errors="replace")
            for batch in batched(words, _WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._ids.dtype
        )
        ends = np.flatnonzero(ids == self._separator) - np.arange(len(words))
        entries = len(self._keys) + np.arange(len(words))
        positions = np.searchsorted(self._keys, keys)
        self._keys, self._entries = np.insert(self._keys, positions, keys), np.insert(
            self._entries, positions, entries
        )
        self._bounds = np.append(self._bounds, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids[ids != self._separator])
        return entries

    def __call__(self, texts: Sequence[bytes]) -> EncodedTexts:
        words = TokenizedTexts(texts)
        data = np.frombuffer(words.data, np.uint8)
        last_bytes = data[words.ends - 1]
        # Split off a trailing period or comma after a letter, so "word", "word." and "word," share one cache entry.
        has_punct = _IS_STOP[last_bytes] & _IS_LETTER[data[words.ends - 2]]
        segment_offsets = offsets(1 + has_punct)
        starts = np.repeat(words.ends - 1, 1 + has_punct)
        ends = np.repeat(words.ends, 1 + has_punct)
        starts[segment_offsets[:-1]], ends[segment_offsets[:-1]] = (
            words.starts,
            words.ends - has_punct,
        )

        segments = group_values(hash_spans(words.data, starts, ends))
        entries = look_up(self._keys, self._entries, segments.keys, default=-1)
        misses = segments.examples[entries < 0]
        uncached_words = [
            words.data[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        entries[entries < 0] = self._add(segments.keys[entries < 0], uncached_words)

        cache_offsets = self._bounds[entries]
        lengths = (self._bounds[entries + 1] - cache_offsets)[segments.of_value]
        word_token_offsets = offsets(lengths)[segment_offsets]
        is_sentence_end = _ENDS_SENTENCE[last_bytes] | _ENDS_LINE[data[words.ends]]
        ids = self._ids[
            concat_ranges(cache_offsets[segments.of_value], lengths)
        ].astype(np.uint32)
        return EncodedTexts(
            ids,
            word_token_offsets[words.bounds[1:]],
            word_token_offsets[1:][is_sentence_end],
        )


def build_text_encoder(
    tokenizer_json: str,
) -> Callable[[Sequence[bytes]], EncodedTexts]:
    """Build a function from ``tokenizer_json`` that encodes texts without adding special tokens.

    Uses the cached word encoder, which is several times faster, if it matches the tokenizer's output on a probe text.
    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace.
    """
    tokenizer = _load_tokenizer(tokenizer_json)
    expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    word_encoder = _CachedWordEncoder(tokenizer)
    return (
        word_encoder
        if word_encoder([_PROBE_TEXT.encode()]).ids.tolist() == expected
        else partial(_encode_full_texts, _load_tokenizer(tokenizer_json))
    )

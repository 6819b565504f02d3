"""Hashing and grouping of numpy arrays inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into 64-bit hashes."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    for shift, factor in ((30, MIX_A), (27, MIX_B)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of the given lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with the given starts and lengths, one after another."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which runs of equal values begin."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The positions of signed 64-bit hashes in ascending order.

    Sorting values is several times faster than sorting positions, so each position rides in the low bits of its hash.
    The rare hashes that differ only in those bits are put right afterwards.
    """
    low_bits = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~low_bits | np.arange(len(hashes))
    order.sort()
    order &= low_bits
    ordered = hashes.take(order)
    return (
        order[np.argsort(ordered, kind="stable")]
        if (ordered[1:] < ordered[:-1]).any()
        else order
    )


class Groups(NamedTuple):
    """Equal values brought together. All fields but the last have one entry per distinct value, ascending."""

    keys: np.ndarray
    sizes: np.ndarray
    examples: np.ndarray
    of_value: np.ndarray


def group_values(values: np.ndarray) -> Groups:
    """The distinct values, how often and at which position each occurs, and the group of every value."""
    order = np.argsort(values)
    ordered = values[order]
    starts = run_starts(ordered)
    sizes = np.diff(starts, append=len(values))
    of_value = np.empty(len(values), np.int32)
    of_value[order] = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
    return Groups(ordered[starts], sizes, order[starts], of_value)


def look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int
) -> np.ndarray:
    """The value of each wanted key among the ascending ``keys``, or ``default``."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, which is read eight bytes at a time and needs seven to spare."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    if len(longer):
        n_more = (lengths[longer] - 1) // 8
        skips = 8 * concat_ranges(1, n_more)
        span = np.repeat(longer, n_more)
        more = (
            eights[starts[span] + skips]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skips, 8)]
        )
        hashes[longer] += np.add.reduceat(
            mix64(more + mix64(skips)), offsets(n_more)[:-1]
        )
    return mix64(hashes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def rabin_karp(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = MIX_A
) -> np.ndarray:
    """The polynomial hash modulo 2**64 of each span of ``symbols``, at a cost that does not grow with its length.

    A span's hash is the difference of two prefix sums, divided by the power of the odd ``base`` at its start.
    """
    prefixes = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(base, len(symbols)), out=prefixes[1:])
    return (prefixes[ends] - prefixes[starts]) * _powers(
        pow(int(base), -1, 1 << 64), len(prefixes)
    )[starts]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into an Arrow column of lists with the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)

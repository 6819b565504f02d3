"""An FM-index (Ferragina and Manzini, FOCS 2000) over one shard's words, with vectorized phrase search."""

import numpy as np

from offerlake.llm.arrays import offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be the only 0."""
    size = len(symbols)
    order = np.arange(size)
    ranks = symbols.astype(np.int64)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = (
            ranks[suffixes] << 32
            | ranks[np.minimum(suffixes + prefix_length, size - 1)]
        )
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_length = 2 * prefix_length
    return order


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        prefix_masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & prefix_masks
        )

    def descend(self, positions: np.ndarray, is_one: np.ndarray) -> np.ndarray:
        """Map positions to the next level, which stores this level's zeros followed by its ones."""
        ones_before = self.rank(positions)
        return np.where(is_one, self.n_zeros + ones_before, positions - ones_before)


class WaveletTree:
    """Rank queries over a symbol sequence, with all nodes of a level in one bit vector (the wavelet matrix layout).

    Levels branch on the least significant bit first. This leaves the symbols sorted at the last level, so a traversal
    returns a symbol's rank plus the count of all smaller symbols, which is exactly the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = (symbols & 1 << bit).astype(bool)
            self._levels.append(_RankBitVector(is_one))
            symbols = np.concatenate(
                (symbols.compress(~is_one), symbols.compress(is_one))
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbol at that position."""
        for bit, level in enumerate(self._levels):
            positions = level.descend(
                positions,
                level.at(positions) if symbols is None else symbols & 1 << bit,
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sample_rate`` text positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each phrase's suffix array range by backward search, and return the first rows and row counts.

        A phrase is a non-empty span of ``symbols``, all of which must occur in the indexed sequence.
        """
        row_bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, depth = np.arange(len(starts)), 1
        while len(active):
            row_bounds[:, active] = self._preceding.sorted_rank(
                row_bounds[:, active], symbols[ends[active] - depth]
            )
            active = active[
                (row_bounds[0, active] < row_bounds[1, active])
                & (ends[active] - depth > starts[active])
            ]
            depth += 1
        return row_bounds[0], row_bounds[1] - row_bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            n_steps = n_steps + 1
        return positions

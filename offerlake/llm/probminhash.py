"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard similarity"
(2020), and Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions"
(2018). If neither text has repeated shingles, the similarity reduces to the standard Jaccard index.
"""

from collections.abc import Sequence

import numpy as np

from offerlake.llm.arrays import GOLDEN, group_values, mix64, offsets, rabin_karp
from offerlake.llm.words import TokenizedTexts

ROUNDING_TOLERANCE = 1e-9
_REGISTER_BITS = 20


class Shingles:
    """The distinct ``width``-word shingles of each ASCII-lowercased text. A shorter text is a single shingle.

    Each shingle is weighted by 1 + log(count), so that a heavily repeated phrase cannot dominate the text.
    """

    def __init__(self, texts: Sequence[bytes], width: int):
        words = TokenizedTexts(texts)
        text_ids, starts, ends = words.shingles(width)
        keys = mix64(rabin_karp(words.hashes(lower=True), starts, ends))
        distinct = group_values(keys + mix64(text_ids))
        counts = np.zeros(len(keys), np.int32)
        counts[distinct.examples] = distinct.sizes
        unique_idx = np.flatnonzero(counts)
        self.n_texts = len(texts)
        self.owners = text_ids[unique_idx]
        self.keys = keys[unique_idx]
        self.weights = 1 + np.log(counts[unique_idx])
        self._bounds = offsets(np.bincount(self.owners, minlength=len(texts)))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle values for each text."""
        return np.add.reduceat(values, self._bounds[:-1], dtype=np.float64)

    def similarity(self, left_id: int, right_id: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at the two given indices.

        Each shared shingle i contributes 1 / sum over j of max(x[j] / x[i], y[j] / y[i]). With shared shingles sorted
        by x / y, the maximum comes from y up to i and from x after it, so cumulative sums give all terms.
        """
        left, right = (
            slice(*self._bounds[text_id : text_id + 2])
            for text_id in (left_id, right_id)
        )
        _, left_shared, right_shared = np.intersect1d(
            self.keys[left], self.keys[right], True, return_indices=True
        )
        x = self.weights[left][left_shared]
        y = self.weights[right][right_shared]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix = self.weights[left].sum() - x.cumsum()
        y_prefix = self.weights[right].sum() - y.sum() + y.cumsum()
        return float((1 / (x_suffix / x + y_prefix / y)).sum())

    def merge_classes(self, classes: np.ndarray, threshold: float) -> np.ndarray:
        """Return class labels after merging all ``classes`` linked by a text pair of at least ``threshold`` similarity.

        One pass over the shingles gives a text's shared weight with every other text. Texts sharing fractions a and b
        of their weight have similarity at most 1 / (1 / a + 1 / b - 1), so few pairs need an exact comparison. The
        text with the highest mean shingle frequency goes first, and texts already merged into its class are skipped.
        """
        distinct = group_values(self.keys)
        n_shingles = np.diff(self._bounds)
        totals = self.per_text(self.weights)
        order = np.argsort(
            -self.per_text(distinct.sizes[distinct.of_value]) / n_shingles
        )
        classes = classes.copy()
        key_ids = distinct.of_value.astype(np.intp)
        key_weights = np.zeros(len(distinct.keys))
        for i in order:
            if i != order[0] and classes[i] == classes[order[0]]:
                continue
            span = slice(*self._bounds[i : i + 2])
            key_weights[key_ids[span]] = self.weights[span]
            shared = np.maximum(
                self.per_text(key_weights.take(key_ids)), ROUNDING_TOLERANCE
            )
            key_weights[key_ids[span]] = 0
            # Weights are at least 1, so another text's shared weight exceeds this by at most its weight from repeats.
            max_other_shared = np.minimum(
                totals, shared + totals - n_shingles + ROUNDING_TOLERANCE
            )
            upper_bounds = 1 / (totals[i] / shared + totals / max_other_shared - 1)
            for j in np.flatnonzero(
                (upper_bounds >= threshold - ROUNDING_TOLERANCE)
                & (classes != classes[i])
            ):
                if (
                    classes[j] != classes[i]
                    and self.similarity(i, j) >= threshold - ROUNDING_TOLERANCE
                ):
                    classes[classes == classes[j]] = classes[i]
        return classes

    def signatures(self, n_registers: int) -> np.ndarray:
        """Return a row of shingle keys per text. Two texts match in a register with probability equal to similarity.

        Each shingle seeds a Poisson process with its weight as the rate. Points are assigned to random registers, and
        each register keeps the earliest-arriving shingle. A process stops once it passes the arrival times of all its
        text's registers, which takes a single point in a long text. Active processes draw more points in each pass.
        """
        min_arrivals = np.full(self.n_texts * n_registers, np.inf)
        register_keys = np.zeros(len(min_arrivals), np.uint64)
        keys, text_ids, weights, times, n_drawn = (
            self.keys,
            self.owners,
            self.weights,
            np.zeros(len(self.keys)),
            0,
        )
        while len(keys):
            n_points = 1 + n_drawn // 2
            draws = mix64(
                keys
                + GOLDEN
                * np.arange(n_drawn, n_drawn + n_points, dtype=np.uint64)[:, None]
            )
            uniform = ((draws >> _REGISTER_BITS).view(np.int64) + 0.5) / (
                1 << 64 - _REGISTER_BITS
            )
            registers = (
                draws.view(np.int64) & (1 << _REGISTER_BITS) - 1
            ) * n_registers >> _REGISTER_BITS
            arrivals, flat_idx = (
                times - np.log(uniform).cumsum(axis=0) / weights,
                text_ids * n_registers + registers,
            )
            np.minimum.at(min_arrivals, flat_idx.ravel(), arrivals.ravel())
            min_idx = np.flatnonzero(min_arrivals[flat_idx] == arrivals)
            register_keys[flat_idx.ravel()[min_idx]] = keys[min_idx % len(keys)]
            active = np.flatnonzero(
                arrivals[-1]
                < min_arrivals.reshape(-1, n_registers).max(axis=1)[text_ids]
            )
            keys, text_ids, weights, times = (
                values[active] for values in (keys, text_ids, weights, arrivals[-1])
            )
            n_drawn += n_points
        return register_keys.reshape(-1, n_registers)

    def bands(self, n_bands: int, band_size: int) -> np.ndarray:
        """Return a row of LSH band hashes per text, each over ``band_size`` signature registers and their indices."""
        n_registers = n_bands * band_size
        register_hashes = mix64(
            self.signatures(n_registers) + mix64(np.arange(n_registers))
        )
        return (
            register_hashes.reshape(-1, n_bands, band_size).sum(axis=2).view(np.int64)
        )

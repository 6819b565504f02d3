"""Numerical core of a hashed maximum-entropy language model with a class-factored softmax.

Based on Goodman ("Classes for fast maximum entropy training", 2001) and Mikolov et al. ("Strategies for training
large scale neural network language models", 2011): P(word | history) = P(class | history) P(word | class, history).
Large classes are factored further into subclasses, so each word is predicted by a few small softmax decisions.
For each decision, every n-gram and skip-gram feature of the history is hashed to a row of a fixed-size weight table.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from offerlake.llm.arrays import (
    GOLDEN,
    look_up,
    mix64,
    offsets,
    concat_ranges,
    run_starts,
)
from offerlake.llm.words import TokenizedTexts

# Each feature lists the distances of its context words from the target: a bigram, a trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Maximum number of outcomes (classes, subclasses or words) per softmax. Must be a power of two.
WIDTH = 64

_LEVEL_BITS = WIDTH.bit_length() - 1
# Number of words covered by one outcome at each tree level, from the leaves up.
_SPANS = 1 << np.arange(0, 60, _LEVEL_BITS)
_ROOT = -1
_START, _END = mix64(np.arange(2))
_UNUSED_LOGIT = -60.0
_BATCH_TOKENS = 2048
_PRIOR_VISITS = 64.0
_FEW_USES = 6
# Chunk sizes (rows of ``WIDTH`` values, and tokens to hash) that stay in the per-core CPU cache between operations.
_CACHED_ROWS = 768
_CACHED_TOKENS = 8192
_CACHE_LINE_BYTES = 64
# A decision reads only a prefix of its weight rows, using the smallest of these widths that fits all its outcomes.
_WIDTHS = (WIDTH // 8, WIDTH // 4, WIDTH // 2, WIDTH)
# numpy copies a row faster as one opaque value.
_ROW_DTYPE = np.dtype(f"V{4 * WIDTH}")
_NODE_HASH_BITS = 14


def _iter_slices(
    stop: int, size: int = _CACHED_ROWS, start: int = 0
) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    )


class Tokens:
    """Tokenized texts. ``keys`` holds the ASCII-lowercased word hashes, with an end token after each text."""

    def __init__(self, texts: Sequence[bytes]):
        words = TokenizedTexts(texts)
        self.keys = np.insert(words.hashes(lower=True), words.bounds[1:], _END).view(
            np.int64
        )
        self.counts = words.counts + 1
        self.firsts = offsets(self.counts)[:-1]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.firsts)


def history_features(slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row of 32-bit hashes per entry in ``FEATURES``, for the tokens of texts with the given lengths.

    A token's history never crosses a text boundary.
    """
    context_size = max(map(max, FEATURES))
    positions = concat_ranges(0, lengths)
    words = np.pad(slots, (context_size, 0)).astype(np.uint64)
    rows = np.empty((len(FEATURES), len(slots)), np.uint32)
    for chunk in _iter_slices(len(slots), _CACHED_TOKENS):
        context = {
            n: np.where(positions[chunk] < n, _START, words[context_size - n :][chunk])
            for n in range(1, context_size + 1)
        }
        for row, hashes, distances in zip(
            rows, mix64(np.arange(len(FEATURES))), FEATURES
        ):
            for distance in distances:
                hashes = mix64(hashes + context[distance])
            row[chunk] = hashes
    return rows


def _node_hashes(nodes: np.ndarray) -> np.ndarray:
    return (nodes.view(np.uint64) * GOLDEN >> 64 - _NODE_HASH_BITS).view(np.int64)


class WordClasses:
    """A tree of word frequency classes. With all-zero weights, a model on it equals the add-one unigram model.

    A word's slot is its rank by ascending count, and slot 0 is the unknown word. Classes are contiguous slot ranges
    of roughly equal probability mass, so the most frequent words get their own class. Each class has as many levels
    as are needed to distinguish its words. The tree is built from the word count histogram and stores no words.
    """

    def __init__(self, n_words_by_count: Mapping[int, int]):
        self._counts, n_words = np.array([(0, 1), *sorted(n_words_by_count.items())]).T
        self._runs, self._run_masses = offsets(n_words), offsets(
            n_words * (self._counts + 1)
        )
        self.n_slots, self.total_mass = int(self._runs[-1]), int(self._run_masses[-1])
        self.slot_type = np.min_scalar_type(self.n_slots)
        self._bounds = self._class_bounds()
        self._depths = np.searchsorted(_SPANS, np.diff(self._bounds))

        # A node's prior can be non-uniform only if a class or a run of equal counts ends within it.
        self._uneven = np.unique(
            self.paths(np.union1d(self._runs, self._bounds)[1:] - 1)[1]
        )
        starts, levels = np.divmod(self._uneven[1:, None], len(_SPANS))
        ends = self._bounds[np.searchsorted(self._bounds, starts, "right")]
        bounds = np.vstack(
            [
                self._bounds,
                np.minimum(starts + _SPANS[levels] * np.arange(WIDTH + 1), ends),
            ]
        )
        # One prior for each of those nodes, root first, followed by a uniform prior shared by all other nodes.
        masses = np.vstack([np.diff(self._mass_below(bounds)), np.ones(WIDTH)])
        self.priors = (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        self._prior_row_by_hash = np.full(1 << _NODE_HASH_BITS, len(self._uneven))
        np.minimum.at(
            self._prior_row_by_hash,
            _node_hashes(self._uneven),
            np.arange(len(self._uneven)),
        )

    def _mass_below(self, slots: np.ndarray | int) -> np.ndarray:
        return np.interp(slots, self._runs, self._run_masses)

    def _class_bounds(self) -> np.ndarray:
        """Compute class bounds, most frequent words first, giving each class an equal share of the remaining mass."""
        bounds = [self.n_slots]
        for n_remaining in range(WIDTH, 0, -1):
            start = np.interp(
                self._mass_below(bounds[-1]) * (1 - 1 / n_remaining),
                self._run_masses,
                self._runs,
            )
            bounds.append(max(0, min(round(start), bounds[-1] - 1)))
        return np.array(bounds[::-1])

    def counts(self, slots: np.ndarray) -> np.ndarray:
        """Return the training corpus count of the word in each slot."""
        return self._counts[np.searchsorted(self._runs, slots, "right") - 1]

    def paths(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``slots``, the node and the outcome for every step from the root to each slot."""
        classes = np.searchsorted(self._bounds, slots, "right") - 1
        class_offsets = slots - self._bounds[classes]
        depths = self._depths[classes]
        steps = [(np.arange(len(slots)), np.full(len(slots), _ROOT), classes)]
        for level in range(depths.max()):
            idx = np.flatnonzero(depths > level)
            node_offsets = class_offsets[idx] & _SPANS[level] * WIDTH - 1
            steps.append(
                (
                    idx,
                    (slots[idx] - node_offsets) * len(_SPANS) + level,
                    node_offsets >> level * _LEVEL_BITS,
                )
            )
        return tuple(map(np.concatenate, zip(*steps)))

    def prior_rows(self, nodes: np.ndarray) -> np.ndarray:
        """Look up each node's row in ``priors`` by hash, falling back to a search on collisions."""
        rows = self._prior_row_by_hash.take(_node_hashes(nodes))
        n_nonuniform = len(self._uneven)
        collisions = np.flatnonzero(
            (rows < n_nonuniform) & (self._uneven.take(rows, mode="clip") != nodes)
        )
        rows[collisions] = look_up(
            self._uneven,
            np.arange(n_nonuniform),
            nodes[collisions],
            default=n_nonuniform,
        )
        return rows


class _SoftmaxBatch(NamedTuple):
    """Softmax decisions sorted by ascending width, each with its weight rows, prior, target outcome and token index.

    ``step_nos`` are their indices in the output of ``WordClasses.paths``. ``pieces`` are ``(slice, width)`` chunks.
    """

    rows: np.ndarray
    priors: np.ndarray
    outcomes: np.ndarray
    tokens: np.ndarray
    step_nos: np.ndarray
    pieces: list[tuple[slice, int]]


def _aligned_zero_rows(n_rows: int) -> np.ndarray:
    """Allocate cache-line-aligned rows of ``WIDTH`` zeros. By default rows straddle lines, slowing every access."""
    buffer = np.zeros(n_rows * _ROW_DTYPE.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        (n_rows, WIDTH), np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )


def _allocate_scratch_buffers() -> np.ndarray:
    """Allocate two scratch buffers to reuse across chunks."""
    return _aligned_zero_rows(2 * _CACHED_ROWS).reshape(2, -1, WIDTH)


def _take_into_buffer(
    table: np.ndarray, rows: np.ndarray, buffer: np.ndarray
) -> np.ndarray:
    """Gather ``rows`` of a table into the start of ``buffer``. Clip mode avoids the default mode's extra copy."""
    return table.take(rows, 0, buffer[: len(rows)], "clip")


def _sum_by_row(
    batch: _SoftmaxBatch, gradient: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum gradients by weight row. Return the distinct rows, their use counts and each sum's index in ``gradient``.

    Most rows are used once, so their sum is just that decision's gradient. Other sums are written after the
    per-decision gradients. Sorting rows by descending use count lets the n-th uses of all rows be added as one slice,
    several times faster than numpy's segmented sum, which handles only the uses beyond ``_FEW_USES``.
    """
    n_decisions = len(batch.step_nos)
    bits = n_decisions.bit_length()
    decision_by_step = np.empty(n_decisions, int)
    decision_by_step[batch.step_nos] = np.arange(n_decisions)
    dtype = np.uint64 if batch.rows.max() >> 32 - bits else np.uint32
    packed_keys = np.sort(
        batch.rows.astype(dtype) << bits | batch.step_nos.astype(dtype), axis=None
    )
    rows = packed_keys >> bits
    decisions = decision_by_step.take(packed_keys & (1 << bits) - 1)
    starts = run_starts(rows)
    counts = np.diff(starts, append=len(rows))
    shared = np.flatnonzero(counts > 1)
    shared = shared[np.argsort(-counts[shared].astype(np.int16), kind="stable")]
    sum_indices = decisions.take(starts)
    shared_sums = gradient[n_decisions : n_decisions + len(shared)]
    sum_indices[shared] = n_decisions + np.arange(len(shared))
    for chunk in _iter_slices(len(shared)):
        row_starts, n_uses = starts[shared[chunk]], counts[shared[chunk]]
        sums = np.add(
            *(
                _take_into_buffer(gradient, decisions[row_starts + i], scratch[i])
                for i in (0, 1)
            ),
            out=shared_sums[chunk],
        )
        for i in range(2, min(n_uses[0], _FEW_USES)):
            n_rows = np.count_nonzero(n_uses > i)
            sums[:n_rows] += _take_into_buffer(
                gradient, decisions[row_starts[:n_rows] + i], scratch[0]
            )
        if len(n_extra := n_uses[n_uses > _FEW_USES] - _FEW_USES):
            extra = gradient.take(
                decisions[
                    concat_ranges(row_starts[: len(n_extra)] + _FEW_USES, n_extra)
                ],
                axis=0,
            )
            sums[: len(n_extra)] += np.add.reduceat(extra, offsets(n_extra)[:-1])
    return rows.take(starts).astype(int), counts, sum_indices


class MaxentModel:
    """A model over ``WordClasses`` with one row of ``WIDTH`` weights for each of a power-of-two number of hashes."""

    def __init__(self, classes: WordClasses, weights: np.ndarray):
        self.classes, self.weights = classes, weights
        is_used = classes.priors > 0
        priors = np.where(is_used, classes.priors, 1).astype(np.float32)
        biases = np.where(is_used, np.log(priors), np.float32(_UNUSED_LOGIT))
        step_scales = is_used / np.sqrt(priors)
        self._biases = {width: biases[:, :width].copy() for width in _WIDTHS}
        self._step_scales = {width: step_scales[:, :width].copy() for width in _WIDTHS}
        self._width_nos = np.searchsorted(
            _WIDTHS, WIDTH - is_used[:, ::-1].argmax(axis=1)
        ).astype(np.uint8)

    def __getstate__(self) -> tuple:
        """Omit all-zero rows when pickling, because executors keep every model they receive on disk."""
        is_nonzero = self.weights.any(axis=1)
        return self.classes, is_nonzero, self.weights[is_nonzero]

    def __setstate__(self, state: tuple) -> None:
        classes, is_nonzero, rows = state
        self.__init__(classes, _aligned_zero_rows(len(is_nonzero)))
        self.weights[is_nonzero] = rows

    def copy(self) -> "MaxentModel":
        """Return a copy with its own weights, which can be trained independently."""
        weights = _aligned_zero_rows(len(self.weights))
        weights[:] = self.weights
        return MaxentModel(self.classes, weights)

    def _choices(self, features: np.ndarray, slots: np.ndarray) -> _SoftmaxBatch:
        tokens, nodes, outcomes = self.classes.paths(slots)
        priors = self.classes.prior_rows(nodes)
        width_indices = self._width_nos.take(priors)
        order = np.argsort(width_indices, kind="stable")
        tokens, nodes, outcomes, priors = (
            values.take(order) for values in (tokens, nodes, outcomes, priors)
        )
        rows = mix64(features.take(tokens, axis=1) + mix64(nodes)).view(np.int64)
        rows &= len(self.weights) - 1
        bounds = offsets(
            [np.count_nonzero(width_indices == i) for i in range(len(_WIDTHS))]
        ).tolist()
        chunks = [
            (chunk, width)
            for width, start, stop in zip(_WIDTHS, bounds, bounds[1:])
            for chunk in _iter_slices(stop, _CACHED_ROWS * WIDTH // width, start)
        ]
        return _SoftmaxBatch(rows, priors, outcomes, tokens, order, chunks)

    def _odds(
        self, decisions: _SoftmaxBatch, scratch: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk's slice, unnormalized outcome probabilities, row sums and flat target indices.

        The probabilities live in ``scratch[0]`` and are overwritten by the next chunk. Callers may use ``scratch[1]``.
        """
        for chunk, width in decisions.pieces:
            weights, (logit_buf, weight_buf) = self.weights.reshape(
                -1, width
            ), scratch.reshape(2, -1, width)
            logits = _take_into_buffer(
                self._biases[width], decisions.priors[chunk], logit_buf
            )
            for rows in decisions.rows[:, chunk]:
                logits += _take_into_buffer(
                    weights,
                    rows if width == WIDTH else rows * (WIDTH // width),
                    weight_buf,
                )
            exps = np.exp(
                logits.clip(_UNUSED_LOGIT, -_UNUSED_LOGIT, out=logits), out=logits
            )
            yield chunk, exps, np.einsum("ij->i", exps), np.arange(
                0, exps.size, width
            ) + decisions.outcomes[chunk]

    def log10_probabilities(
        self, features: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token, given its features and slot."""
        scores = np.zeros(len(slots))
        scratch = _allocate_scratch_buffers()
        for batch in _iter_slices(len(slots), _CACHED_TOKENS):
            decisions = self._choices(features[:, batch], slots[batch])
            probabilities = np.empty(len(decisions.tokens))
            for chunk, exps, totals, targets in self._odds(decisions, scratch):
                probabilities[chunk] = exps.take(targets).astype(np.float64) / totals
            scores[batch] += np.bincount(decisions.tokens, np.log10(probabilities))
        return scores

    def learn(
        self,
        features: np.ndarray,
        slots: np.ndarray,
        learning_rate: float,
        update_counts: np.ndarray,
    ) -> None:
        """Train for one epoch on shuffled mini-batches, incrementing the per-row ``update_counts`` in place.

        As in AdaGrad, a weight's step size decays with the square root of its expected cumulative squared gradient.
        """
        order = np.random.default_rng(0).permutation(len(slots))
        features = features.take(order, axis=1)
        slots = slots[order]
        gradient = _aligned_zero_rows(0)
        scratch = _allocate_scratch_buffers()
        row_view = self.weights.view(_ROW_DTYPE)[:, 0]
        for batch in _iter_slices(len(slots), _BATCH_TOKENS):
            decisions = self._choices(features[:, batch], slots[batch])
            n_decisions = len(decisions.tokens)
            if len(gradient) < n_decisions + decisions.rows.size // 2:
                gradient = _aligned_zero_rows(n_decisions + decisions.rows.size)
            for chunk, errors, totals, targets in self._odds(decisions, scratch):
                width = errors.shape[1]
                errors /= -totals[:, None]
                errors.ravel()[targets] += 1
                scales = _take_into_buffer(
                    self._step_scales[width],
                    decisions.priors[chunk],
                    scratch[1].reshape(-1, width),
                )
                if width < WIDTH:
                    gradient[chunk] = 0
                np.multiply(errors, scales, gradient[chunk, :width])
            rows, n_updates, sum_indices = _sum_by_row(decisions, gradient, scratch)
            update_counts[rows] = n_updates = update_counts.take(rows) + n_updates
            rates = (learning_rate / np.sqrt(_PRIOR_VISITS + n_updates)).astype(
                np.float32
            )[:, None]
            for chunk in _iter_slices(len(rows)):
                updated = _take_into_buffer(gradient, sum_indices[chunk], scratch[0])
                updated *= rates[chunk]
                updated += _take_into_buffer(self.weights, rows[chunk], scratch[1])
                row_view[rows[chunk]] = updated.view(_ROW_DTYPE)[:, 0]

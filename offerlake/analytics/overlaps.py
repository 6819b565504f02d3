"""Top-N Jaccard similarity matching for the offers within a single Spark group.

Offers are identified by their row index after sorting by id, so ties go to the smaller index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Batch sizes for overlap counting: offers per side, and total tags on the long-list side.
_SIDE, _SIDE_TAGS = 1024, 16_384
# Floating-point tolerance, so a pair exactly at a similarity threshold is not pruned.
_SLACK = 1e-9


class _Pairs(NamedTuple):
    offers: np.ndarray = np.empty(0, np.int64)
    rivals: np.ndarray = np.empty(0, np.int64)
    similarities: np.ndarray = np.empty(0)

    def where(self, mask: np.ndarray) -> "_Pairs":
        return _Pairs(*(values[mask] for values in self))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, along with each list's start offset and length."""
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), np.cumsum(sizes) - sizes, sizes


def _select_top_pairs(candidates: list[_Pairs], n_rows: int, n_matches: int) -> _Pairs:
    """Return the top ``n_matches`` pairs per offer in rank order. Duplicate pairs keep their highest similarity."""
    offers, matches, similarities = map(np.concatenate, zip(_Pairs(), *candidates))
    neg_similarities = np.unique(-similarities)
    dims_by_pair = (n_rows, n_rows, len(neg_similarities) + 1)
    dims_by_rank = (n_rows, len(neg_similarities) + 1, n_rows)
    packed = np.sort(
        np.ravel_multi_index(
            (offers, matches, np.searchsorted(neg_similarities, -similarities)),
            dims_by_pair,
        )
    )
    offers, matches, ranks = np.unravel_index(
        packed[_runs(packed // dims_by_pair[-1])[0]], dims_by_pair
    )
    packed = np.sort(np.ravel_multi_index((offers, ranks, matches), dims_by_rank))
    starts, sizes = _runs(offers)
    is_top_n = np.arange(len(packed)) < np.repeat(starts + n_matches, sizes)
    offers, ranks, matches = np.unravel_index(packed[is_top_n], dims_by_rank)
    return _Pairs(offers, matches, -neg_similarities[ranks])


def _pairs_to_table(pairs: _Pairs, ids: pa.ChunkedArray) -> pa.Table:
    """Convert sorted ``pairs`` to a table with one row per offer, listing its match ids and their similarities."""
    starts, _ = _runs(pairs.offers)
    offsets, ids = (
        pa.array(np.append(starts, len(pairs.offers)), pa.int32()),
        ids.combine_chunks(),
    )
    lists = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (ids.take(pairs.rivals), pairs.similarities)
    )
    return pa.table(
        [ids.take(pairs.offers[starts]), *lists], ["offer_id", "rivals", "similarities"]
    )


def merge_matches(matches: pa.Table, n_matches: int) -> pa.Table:
    """Merge partial results into one row of top matches per offer, keeping the highest similarity for each pair."""
    similarities, starts, sizes = _flatten_lists(matches["similarities"])
    encoded_ids = matches["offer_id"].combine_chunks().dictionary_encode()
    offers = encoded_ids.indices.to_numpy()
    thresholds = np.zeros(len(encoded_ids.dictionary))
    is_full = sizes == n_matches
    np.maximum.at(
        thresholds, offers[is_full], similarities[starts[is_full] + n_matches - 1]
    )
    offers = np.repeat(offers, sizes)
    meets_threshold = similarities >= thresholds[offers]
    all_ids = pa.chunked_array(
        [
            encoded_ids.dictionary,
            *pc.list_flatten(matches["rivals"]).filter(meets_threshold).chunks,
        ]
    )
    ids = all_ids.unique().sort()
    indices = pc.index_in(all_ids, ids).to_numpy()
    pairs = _Pairs(
        indices[offers[meets_threshold]],
        indices[len(thresholds) :],
        similarities[meets_threshold],
    )
    return _pairs_to_table(
        _select_top_pairs([pairs], len(ids), n_matches), pa.chunked_array([ids])
    )


def _enumerate_subsets(
    prefixes: np.ndarray, suffixes: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each prefix with every subset of its suffix. Return the hash keys, row indices and added tag counts."""
    tags, starts, sizes = _flatten_lists(suffixes)
    subsets = []
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        keys = prefixes[rows][None]
        n_added = np.zeros(1, np.int8)
        for i in range(size):
            keys = np.vstack([keys, keys ^ tags[starts[rows] + i]])
            n_added = np.append(n_added, n_added + 1)
        subsets.append(
            (keys.ravel(), np.tile(rows, len(keys)), np.repeat(n_added, len(rows)))
        )
    return tuple(map(np.concatenate, zip(*subsets)))


def subset_matches(offers: pa.Table, n_matches: int) -> pa.Table:
    """Find each row's top matches, counting its prefix (``stem``) and shared suffix (``rest``) tags as the overlap."""
    offers = offers.sort_by("offer_id")
    companies, n_tags, depths = (
        offers[name].to_numpy() for name in ("company", "n_tags", "depth")
    )
    shortest_first = np.argsort(n_tags, kind="stable")
    keys, row_indices, n_added = _enumerate_subsets(
        offers["stem"].to_numpy()[shortest_first], offers["rest"].take(shortest_first)
    )

    # Group rows with the same subset into a block, sorted by ascending tag count.
    order = np.argsort(keys)
    _, sizes = _runs(keys[order])
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    ends = np.repeat(np.cumsum(sizes), sizes)
    members = shortest_first[np.sort(ends << 32 | row_indices[order]) & 0xFFFFFFFF]
    n_shared = depths[members] + n_added[order]
    lengths = n_tags[members]
    employers = companies[members]
    n_unshared = lengths - n_shared
    starts, run_lengths = _runs(employers)
    next_employer = np.repeat(starts + run_lengths, run_lengths)

    # Scan each member's block, skipping its own employer. The Nth similarity is a lower bound across all its blocks.
    steps = []
    cursors = ends - np.repeat(sizes, sizes)
    for _ in range(n_matches):
        is_same_employer = (cursors < ends) & (
            employers.take(cursors, mode="clip") == employers
        )
        cursors[is_same_employer] = next_employer[cursors[is_same_employer]]
        steps.append(
            (
                cursors,
                n_shared
                * (cursors < ends)
                / (n_unshared + lengths.take(cursors, mode="clip")),
            )
        )
        cursors = cursors + 1
    thresholds = np.full(len(offers), _SLACK)
    np.maximum.at(thresholds, members, steps[-1][1])
    candidates, thresholds = [], thresholds[members]
    for cursors, similarities in steps:
        selected = np.flatnonzero(similarities >= thresholds)
        candidates.append(
            _Pairs(
                members[selected], members[cursors[selected]], similarities[selected]
            )
        )
    return _pairs_to_table(
        _select_top_pairs(candidates, len(offers), n_matches), offers["offer_id"]
    )


def _min_required_overlap(
    thresholds: np.ndarray, combined_sizes: np.ndarray, kind: np.dtype
) -> np.ndarray:
    """Return the minimum overlap for two lists of total length ``combined_sizes`` to reach a similarity threshold."""
    return (
        np.ceil(thresholds * combined_sizes / (1 + thresholds) - _SLACK)
        .clip(1, np.iinfo(kind).max)
        .astype(kind)
    )


def long_list_matches(offers: pa.Table, n_matches: int) -> pa.Table:
    """Compare ``is_probe`` rows with the rest and return each row's top matches that meet its threshold (``floor``)."""
    offers = offers.sort_by("offer_id")
    companies, thresholds, is_probe = (
        offers[name].to_numpy().copy() for name in ("company", "floor", "is_probe")
    )
    tags, starts, sizes = _flatten_lists(offers["tags"])
    vocabulary, tags = np.unique(tags, return_inverse=True)
    longest_first = np.argsort(-sizes, kind="stable")
    all_probes = longest_first[is_probe[longest_first]]
    all_candidates = longest_first[~is_probe[longest_first]]
    batch_starts, _ = _runs(
        np.cumsum(sizes[all_probes].clip(_SIDE_TAGS // _SIDE)) // _SIDE_TAGS
    )
    # Start with small batches, since few pairs can be pruned until the probes have thresholds.
    candidate_batches = np.split(
        all_candidates,
        [
            _SIDE // 64,
            _SIDE // 16,
            _SIDE // 4,
            *range(_SIDE, len(all_candidates), _SIDE),
        ],
    )

    top_pairs = _Pairs()
    for probes in np.split(all_probes, batch_starts)[1:]:
        probe_tags, tag_indices = np.unique(
            _flatten_lists(offers["tags"].take(probes))[0], return_inverse=True
        )
        # Tag-by-probe incidence matrix. The last row is a sentinel for tags that appear in no probe.
        incidence = np.zeros(
            (len(probe_tags) + 1, len(probes)), np.min_scalar_type(sizes[probes[0]] + 1)
        )
        incidence[tag_indices, np.repeat(np.arange(len(probes)), sizes[probes])] = 1
        tag_to_row = np.full(len(vocabulary), len(probe_tags))
        tag_to_row[np.searchsorted(vocabulary, probe_tags)] = np.arange(len(probe_tags))

        probe_matches, candidate_matches = _Pairs(), []
        for candidates in filter(len, candidate_batches):
            overlap = np.zeros((len(candidates), len(probes)), incidence.dtype)
            for i in range(sizes[candidates[0]]):
                active = candidates[sizes[candidates] > i]
                overlap[: len(active)] += incidence.take(
                    tag_to_row[tags[starts[active] + i]], axis=0
                )
            has_min_overlap = overlap >= _min_required_overlap(
                thresholds[probes],
                sizes[probes] + sizes[candidates[-1]],
                incidence.dtype,
            )
            has_min_overlap |= (
                overlap
                >= _min_required_overlap(
                    thresholds[candidates],
                    sizes[candidates] + sizes[probes[-1]],
                    incidence.dtype,
                )[:, None]
            )
            rows, columns = np.divmod(np.flatnonzero(has_min_overlap), len(probes))
            candidate = candidates[rows]
            probe = probes[columns]
            n_shared = overlap[rows, columns]
            similarities = n_shared / (sizes[candidate] + sizes[probe] - n_shared)
            is_competitor = companies[candidate] != companies[probe]
            probe_pairs = _Pairs(probe, candidate, similarities).where(
                is_competitor & (similarities >= thresholds[probe])
            )
            candidate_pairs = _Pairs(candidate, probe, similarities).where(
                is_competitor & (similarities >= thresholds[candidate])
            )
            candidate_matches.append(
                _select_top_pairs([candidate_pairs], len(offers), n_matches)
            )
            probe_matches = _select_top_pairs(
                [probe_matches, probe_pairs], len(offers), n_matches
            )
            match_starts, match_counts = _runs(probe_matches.offers)
            last_indices = match_starts[match_counts == n_matches] + n_matches - 1
            thresholds[probe_matches.offers[last_indices]] = probe_matches.similarities[
                last_indices
            ]
        top_pairs = _select_top_pairs(
            [top_pairs, probe_matches, *candidate_matches], len(offers), n_matches
        )
    return _pairs_to_table(top_pairs, offers["offer_id"])

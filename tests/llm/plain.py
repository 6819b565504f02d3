"""Slow, simple reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def find_repeated_positions(items: list, width: int, counts: Counter) -> set[int]:
    """Return the positions covered by any n-gram with a count above one."""
    starts = (
        start for start, ngram in enumerate(windows(items, width)) if counts[ngram] > 1
    )
    return {pos for start in starts for pos in range(start, start + width)}


def base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols, n_repeats = len(re.findall("[#*$%&|<>]", text or "")), len(
        find_repeated_positions(tokens, 5, Counter(windows(tokens, 5)))
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
    )


def contamination(
    texts: list[str | None], benchmark_items: list[tuple], width: int
) -> list[tuple[set[int], set[int]]]:
    """Return the contaminated word positions and matching benchmark item IDs for each text."""
    ids_by_ngram = {}
    for item_id, text in benchmark_items:
        if tokens := alphanumeric_words(text):
            for ngram in windows(tokens, min(width, len(tokens))):
                ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths, results = set(map(len, ids_by_ngram)), []
    for tokens in map(alphanumeric_words, texts):
        matches = [
            (pos, ngram)
            for n in lengths
            for pos, ngram in enumerate(windows(tokens, n))
            if ngram in ids_by_ngram
        ]
        positions = {
            pos for start, ngram in matches for pos in range(start, start + len(ngram))
        }
        results.append(
            (
                positions,
                {item_id for _, ngram in matches for item_id in ids_by_ngram[ngram]}
                - {None},
            )
        )
    return results


def shingle_weights(text: str | None) -> dict[tuple, float]:
    tokens = words(lower(text))
    return {
        shingle: 1 + math.log(n)
        for shingle, n in Counter(windows(tokens, min(5, len(tokens)))).items()
    }


def probability_jaccard(x: dict, y: dict) -> float:
    weight_pair_counts = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys()
    )
    return sum(
        n
        / sum(
            m * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), m in weight_pair_counts.items()
        )
        for (x_i, y_i), n in weight_pair_counts.items()
        if x_i and y_i
    )


def find_duplicate_clusters(
    texts: list[str | None], threshold: float = 0.8
) -> list[set[int]]:
    """Return each text's connected component in the similarity graph, as a set of text indices."""
    weights = list(map(shingle_weights, texts))
    clusters = [{i} for i in range(len(texts))]
    shingles = [set(map(hash, shingle_set)) for shingle_set in weights]
    for a, b in combinations(range(len(texts)), 2):
        if b not in clusters[a] and not shingles[a].isdisjoint(shingles[b]):
            if probability_jaccard(weights[a], weights[b]) >= threshold - 1e-9:
                merged = clusters[a] | clusters[b]
                for member in merged:
                    clusters[member] = merged
    return clusters

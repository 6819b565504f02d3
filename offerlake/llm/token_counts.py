"""Count greedy WordPiece tokens in linear time without materializing them.

Longest-match-first tokenization backtracks and rereads bytes whenever a match ends. The automaton of Song et al.
("Fast WordPiece tokenization", EMNLP 2021) avoids this: each node of the vocabulary trie stores the number of tokens
to emit when no edge matches (failure pops) and the node where matching resumes (failure link).
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from offerlake.llm.words import each_value, to_utf8_bytes
from offerlake.sources.tables import unique_column_name

CONTINUATION_PREFIX = "##"
COUNTS = ("n_words", "n_tokens", "n_unknown")

_WORD_ROOT, _INNER_ROOT, _NO_NODE = 0, 1, -1
_CACHED_WORDS, _CACHED_WORD_BYTES = 1 << 18, 64


def read_word_pieces(path: str) -> list[str]:
    """Load a WordPiece vocabulary from a text file with one piece per line or from a SentencePiece model.

    Continuation pieces in the result are prefixed with ``##``. A SentencePiece ``.model`` marks word-initial pieces
    instead, and its unmarked pieces may appear anywhere in a word.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocab = []
    for piece_id in range(model.get_piece_size()):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            piece = model.id_to_piece(piece_id)
            vocab += (
                [piece[1:]]
                if piece.startswith("▁")
                else [piece, CONTINUATION_PREFIX + piece]
            )
    return vocab


class LongestMatchAutomaton:
    """A byte-level WordPiece trie with a failure link and a failure pop count for each node."""

    def __init__(self, vocab: Iterable[str]):
        children, terminal_nodes = [{}, {}], set()
        for piece in filter(None, vocab):
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _INNER_ROOT if is_continuation else _WORD_ROOT
            for byte in (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ).encode():
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links, self._pops = links, pops = [_NO_NODE] * len(children), [0] * len(
            children
        )
        queue = deque([_WORD_ROOT, _INNER_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = _INNER_ROOT, 1
                    continue
                fallback, n_popped = links[parent], pops[parent]
                while fallback != _NO_NODE and byte not in children[fallback]:
                    fallback, n_popped = links[fallback], n_popped + pops[fallback]
                if fallback != _NO_NODE:
                    links[node], pops[node] = children[fallback][byte], n_popped

    def count(self, word: bytes) -> int:
        """Return the number of tokens in ``word`` under greedy matching, or 0 if it cannot be tokenized."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, n_tokens = _WORD_ROOT, 0
        for byte in word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, n_tokens = links[node], n_tokens + pops[node]
                if node == _NO_NODE:
                    return 0
            node = child
        while node not in (_INNER_ROOT, _NO_NODE):
            node, n_tokens = links[node], n_tokens + pops[node]
        return n_tokens if node == _INNER_ROOT else 0


def count_tokens(docs: DataFrame, vocab: Iterable[str]) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown`` on every row of ``docs``, without a shuffle.

    Words are split on ASCII whitespace and matched with no normalization or length limit. A word that cannot be
    tokenized with ``vocab`` counts as one unknown token. All counts are 0 for null and empty texts.
    """
    automaton = LongestMatchAutomaton(vocab)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = automaton.count
        count_cached = lru_cache(_CACHED_WORDS)(automaton.count)

        def count_text(text: bytes) -> tuple[int, int, int]:
            lengths = [
                count_cached(word) if len(word) <= _CACHED_WORD_BYTES else count(word)
                for word in text.split()
            ]
            n_unknown = lengths.count(0)
            return len(lengths), sum(lengths) + n_unknown, n_unknown

        for texts in batches:
            yield pa.array(
                map(count_text, each_value(texts)),
                pa.struct(dict.fromkeys(COUNTS, pa.int64())),
            )

    count_udf = arrow_udf(
        count_batches, ", ".join(f"{name} long" for name in COUNTS)
    ).asNondeterministic()
    counts_col = unique_column_name("counts", docs)
    counts_df = docs.withColumn(counts_col, count_udf(to_utf8_bytes()))
    return counts_df.withColumns({name: col(counts_col)[name] for name in COUNTS}).drop(
        counts_col
    )

"""Test the longest-match automaton against greedy matching with backtracking and the tokenizers library."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from offerlake.llm.queries import WORD_PIECE_VOCABULARY
from offerlake.llm.tables import tokenizer_file
from offerlake.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    create_docs_df,
    make_docs,
    generate_prose,
    with_conflicting_columns,
)


def count_tokens_greedily(word: str, vocab: set[str]) -> int:
    max_token_length = max(map(len, vocab), default=0)
    n_tokens = 0
    while word:
        prefix = "##" if n_tokens else ""
        match_length = next(
            (
                n
                for n in range(min(len(word), max_token_length), 0, -1)
                if prefix + word[:n] in vocab
            ),
            0,
        )
        if not match_length:
            return 0
        word, n_tokens = word[match_length:], n_tokens + 1
    return n_tokens


VOCABULARIES = st.sets(
    st.tuples(st.sampled_from(["", "##"]), st.text("aéè", min_size=1, max_size=5)).map(
        "".join
    )
)


@given(
    VOCABULARIES,
    st.sets(st.sampled_from(["a", "é", "è", "##a", "##é", "##è"])),
    st.text("aéè", min_size=1, max_size=30),
)
def test_automaton_counts_match_greedy_reference(vocab, char_tokens, word):
    assert LongestMatchAutomaton(vocab | char_tokens).count(
        word.encode()
    ) == count_tokens_greedily(word, vocab | char_tokens)


def test_failure_transition_can_emit_multiple_tokens():
    automaton = LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        automaton.count(word) for word in (b"abcdz", b"abcdx", b"abcdy", b"abcd", b"b")
    ] == [4, 1, 3, 0, 0]


def test_counts_match_tokenizers_library_on_real_vocabulary():
    vocab = sorted(
        set(read_word_pieces(tokenizer_file(WORD_PIECE_VOCABULARY))) | {"[UNK]"}
    )
    automaton = LongestMatchAutomaton(vocab)
    model = WordPiece({token: token_id for token_id, token in enumerate(vocab)})
    for word in plain.words(
        f"{generate_prose(0, 2000)} {EDGE_CASE_DOCS[4]['text']} Unbelievably 2024-01-01 \U0001fae8"
    ):
        tokens = [token.value for token in model.tokenize(word)]
        assert automaton.count(word.encode()) == (
            0 if tokens == ["[UNK]"] else len(tokens)
        )


def test_count_tokens_handles_edge_cases(spark, tmp_path):
    vocab = {"x", "##x", "##xxx", "ka", "kalo", "##lo", "##mi", "again", "same", "##."}
    (tmp_path / "vocab.txt").write_text("\n".join(vocab) + "\n")
    docs = EDGE_CASE_DOCS + make_docs(["x" * 200_000])
    expected = Counter()
    for doc in docs:
        tokens_per_word = [
            count_tokens_greedily(word, vocab) for word in plain.words(doc["text"])
        ]
        expected[
            doc["doc_id"],
            len(tokens_per_word),
            sum(max(n, 1) for n in tokens_per_word),
            tokens_per_word.count(0),
            "mine",
        ] += 1
    counts_df = count_tokens(
        with_conflicting_columns(create_docs_df(spark, docs)),
        read_word_pieces(str(tmp_path / "vocab.txt")),
    )
    assert (
        collect_multiset(
            counts_df, "doc_id", "n_words", "n_tokens", "n_unknown", "_counts"
        )
        == expected
    )
    assert count_tokens(create_docs_df(spark, []), vocab).collect() == []

"""Test sequence packing against a quadratic dynamic programming solution and the tokenizer's token IDs."""

from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerlake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from offerlake.llm.queries import PACKING_TOKENIZER
from offerlake.llm.tables import tokenizer_file
from offerlake.llm.tokenizing import build_text_encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    make_docs,
    generate_prose,
    with_conflicting_columns,
)


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 1, 3, 20])),
        min_size=1,
        max_size=40,
    )
)
def test_find_optimal_cuts_minimizes_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    penalty_at = dict(zip(positions, penalties))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalty_at[end] + min(
            min_cost[start] + 10 - (end - start)
            for start in min_cost
            if end - start <= 10
        )
    cuts = find_optimal_cuts(positions, penalties, 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 10
    assert (
        sum(10 - (end - start) + penalty_at[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    return tokenizer, build_text_encoder(tokenizer.to_str())


FRAGMENTS = [*"aZs'.,!1 \n\t\r\x00\x1c\x85\xa0́éΣİ漢😀", "<|endoftext|>", "'ll"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    tokenizer, encode = encoders
    ids, text_ends, _ = encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, text_ends[:-1])] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_segments_fill_sequences_in_order_and_reconstruct_documents(spark, name):
    docs = make_docs(generate_prose(n, 7 * n) for n in range(100)) + EDGE_CASE_DOCS
    input_df = with_conflicting_columns(create_docs_df(spark, docs), "start", "offset")
    packed_df = pack_documents(
        input_df,
        tokenizer_file(name),
        PackingConfig(max_length=1024),
        shard_bytes=150_000,
    )
    segments = packed_df.orderBy("sequence_id", "offset").collect()

    sequences = [
        list(group)
        for _, group in groupby(segments, lambda segment: segment.sequence_id)
    ]
    for sequence in sequences:
        *offsets, length = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert [(segment.offset, segment.sequence_length) for segment in sequence] == [
            (offset, length) for offset in offsets
        ]
        assert length <= 1024
    assert sum(segment.length for segment in segments) > 0.95 * 1024 * len(sequences)

    reconstructed = []
    for segment in segments:
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(segment.token_ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoded = [
        (
            doc["doc_id"],
            tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [2],
        )
        for doc in docs
    ]
    expected = Counter((doc_id, len(ids), *ids) for doc_id, ids in encoded)
    assert (
        Counter((doc_id, n_tokens, *ids) for doc_id, n_tokens, ids in reconstructed)
        == expected
    )
    doc_ids = [doc_id for doc_id, _, _ in reconstructed if doc_id is not None]
    assert doc_ids == sorted(doc_ids)


def test_cuts_prefer_document_boundaries_over_sentence_boundaries(spark):
    docs_df = create_docs_df(
        spark, make_docs(["a b c. d e", "f g. h i j", "a b c. d e f g. h i j k"])
    )
    packed_df = pack_documents(
        docs_df, tokenizer_file(PACKING_TOKENIZER), PackingConfig(max_length=10)
    )
    expected = [(0, 0, 7, 0), (1, 0, 7, 1), (2, 0, 9, 2), (2, 9, 5, 3)]
    assert (
        list(
            map(
                tuple,
                packed_df.select("doc_id", "start", "length", "sequence_id").collect(),
            )
        )
        == expected
    )


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = create_docs_df(
        spark, make_docs(generate_prose(n, 200) for n in range(300))
    )
    path = tokenizer_file(PACKING_TOKENIZER)
    single_partition_rows, multi_partition_rows = (
        sorted(
            pack_documents(docs_df.repartition(n), path, shard_bytes=150_000).collect()
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert pack_documents(docs_df.limit(0), path).collect() == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encoders):
    texts = ["a b c. d e", None, "f g. h i j"]
    first_ids, _, last_ids = (
        encoders[0].encode(text or "", add_special_tokens=False).ids for text in texts
    )
    packed_df = pack_documents(
        create_docs_df(spark, make_docs(texts)),
        tokenizer_file(PACKING_TOKENIZER),
        PackingConfig(max_length=10),
    )
    rows = sorted(
        assemble_sequences(
            with_conflicting_columns(packed_df, "pieces"), max_length=10, pad_id=300
        ).collect()
    )
    assert [(row.sequence_length, row.offsets, row.doc_ids) for row in rows] == [
        (8, [0, 7], [0, 1]),
        (7, [0], [2]),
    ]
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in rows] == [
        [*first_ids, 2, 2],
        [*last_ids, 2, 300, 300, 300],
    ]
    assert assemble_sequences(packed_df.limit(0)).collect() == []

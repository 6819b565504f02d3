"""Test the corpus queries on the sample tables against SQL or pure Python reference implementations."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from offerlake.llm import queries
from offerlake.llm.tables import tokenizer_file
from tests.llm import plain


def table(data_dir: str, table_name: str, *columns: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


@pytest.fixture
def per_document(spark, sample_dir, texts):
    def run_query(query) -> list:
        rows = query(spark, sample_dir).collect()
        rows_by_id = {row.doc_id: row for row in rows}
        assert len(rows) == len(texts)
        return [rows_by_id[doc_id] for doc_id in texts]

    return run_query


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.texts_without_boilerplate, queries.TEXTS_WITHOUT_BOILERPLATE_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["boilerplate", "repeated passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
        assert sorted(map(tuple, query(spark, sample_dir).collect())) == sorted(
            conn.sql(sql).fetchall()
        )


def test_archived_pages_report_payload_sizes(spark, sample_dir):
    sizes = {
        page_id: len((html or "").encode())
        for page_id, html in table(sample_dir, "pages", "page_id", "html").items()
    }
    assert sorted(
        row[:2] for row in queries.archived_pages(spark, sample_dir).collect()
    ) == sorted(sizes.items())


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    per_document, texts
):
    rows = per_document(queries.language_model_scores)
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts
    ]
    assert [row.n_tokens for row in rows] == [
        len(plain.words(text)) + 1 for text in texts.values()
    ]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_benchmark_contamination_matches_reference(per_document, sample_dir, texts):
    items = list(table(sample_dir, "benchmark", "item_id", "text").items())
    expected = [
        (
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hits),
        )
        for hits, item_ids in plain.contamination(list(texts.values()), items, 10)
    ]
    assert [
        row[2:] for row in per_document(queries.benchmark_contamination)
    ] == expected


def test_quality_scores_predict_held_out_labels(per_document, sample_dir, texts):
    rows = per_document(queries.quality_scores)
    labels = table(sample_dir, "labels", "doc_id", "quality")
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in texts
    ]
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.95
    )


def test_quality_rule_results_agree_with_labels(per_document, sample_dir, texts):
    rows = per_document(queries.quality_verdicts)
    labels = table(sample_dir, "labels", "doc_id", "quality")
    assert [row[1:6] for row in rows] == list(map(plain.base_counts, texts.values()))
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_word_piece_counts(per_document, texts):
    for row, text in zip(per_document(queries.word_piece_counts), texts.values()):
        assert (
            row.n_unknown
            <= row.n_words
            == len(plain.words(text))
            <= row.n_tokens
            <= len(text or "")
        )


def test_packed_sequences_preserve_all_tokens_with_little_padding(
    spark, sample_dir, texts
):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    token_ids = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for doc_id, text in texts.items()
    }
    segments = queries.packed_sequences(spark, sample_dir).collect()
    for doc_id, start, length, checksum, doc_tokens, _, offset in segments:
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        assert doc_tokens == len(token_ids[doc_id]) and offset + length <= 4096
    n_tokens = sum(segment.length for segment in segments)
    assert (
        sum(map(len, token_ids.values()))
        == n_tokens
        > 0.98 * 4096 * len({segment.sequence_id for segment in segments})
    )


def test_duplicate_clusters_match_reference(per_document, texts):
    doc_ids = list(texts)
    expected = [
        (min(doc_ids[i] for i in cluster), len(cluster))
        for cluster in plain.find_duplicate_clusters(list(texts.values()))
    ]
    rows = per_document(queries.duplicate_classes)
    assert [(row.class_id, row.class_size) for row in rows] == expected
    assert sum(row.kept for row in rows) == len(set(expected))

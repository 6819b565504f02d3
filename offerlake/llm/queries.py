"""Queries that run each corpus operator with production settings, given a Spark session and a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from offerlake.llm.boilerplate import MIN_SITES, remove_boilerplate
from offerlake.llm.capture_index import build_index, find_captures
from offerlake.llm.decontamination import find_contamination
from offerlake.llm.language_model import score_texts, train_language_model
from offerlake.llm.near_duplicates import near_duplicate_classes
from offerlake.llm.packing import pack_documents
from offerlake.llm.quality_ranking import classify_quality
from offerlake.llm.quality_rules import apply_rules
from offerlake.llm.repeats import remove_repeats
from offerlake.llm.tables import read_corpus_table, tokenizer_file
from offerlake.llm.token_counts import count_tokens, read_word_pieces
from offerlake.llm.warc import read_captures, write_archives
from offerlake.sources.scratch import scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC32 of ``doc_id``, independently of other rows. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the scratch directory and read them back through the capture index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = scratch_folder(spark, "archive")
    build_index(write_archives(pages, f"{archive_dir}/warc"), f"{archive_dir}/index")
    records = read_captures(
        find_captures(pages, f"{archive_dir}/index"), f"{archive_dir}/warc"
    )
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to", "url"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(7, 2)
    model = train_language_model(docs.where(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark passages and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on the labels from two of three folds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_in_fold(3, 1)
    scored = classify_quality(
        docs, labels.where(~held_out).select("doc_id", col("quality").alias("label"))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocab = read_word_pieces(tokenizer_file(WORD_PIECE_VOCABULARY))
    counts_df = count_tokens(read_corpus_table(spark, data_dir, "documents"), vocab)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing boilerplate lines shared by many sources."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines_removed", "text")


TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
numbered AS (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= {MIN_SITES} AS goes FROM lines
),
cleaned AS (
    SELECT doc_id, count(*) FILTER (goes) AS n_lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines_removed, 0) AS n_lines_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words substring deduplication removes per document and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM numbered
),
counted AS (SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality rules for its language and source, and list any failed rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(PACKING_TOKENIZER),
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the canonical document to keep."""
    clusters = near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))

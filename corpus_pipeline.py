"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last return the ``documents`` table
schema, with ``n_chars`` recomputed where text was removed. Extra input columns are dropped. The quality rules filter
out null and empty texts; when passed directly to a later stage, they are treated as texts with no words.
Null ids, languages and sources are preserved, repeated rows count as duplicates, and empty input yields empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from offerlake.llm.boilerplate import remove_boilerplate
from offerlake.llm.decontamination import find_contamination
from offerlake.llm.near_duplicates import drop_near_duplicates
from offerlake.llm.packing import pack_documents
from offerlake.llm.quality_rules import apply_rules
from offerlake.llm.queries import PACKING_TOKENIZER
from offerlake.llm.tables import read_corpus_table, tokenizer_file
from offerlake.session import build_session
from offerlake.sources.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _drop_emptied_documents(docs: DataFrame, is_modified: Column) -> DataFrame:
    """Drop modified documents that are now blank, and recompute ``n_chars`` for the other modified ones."""
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return (
        docs.where(~is_modified | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source."""
    return apply_rules(docs).where("kept").select(*COLUMNS)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping them only in the first document that contains them."""
    return _drop_emptied_documents(
        remove_boilerplate(docs, keep_first=True), col("n_lines_removed") > 0
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match an item in the ``benchmark`` table under ``sf_dir``."""
    checked_docs = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    is_contaminated = col("n_hit") > 0
    return _drop_emptied_documents(
        checked_docs.withColumn(
            "text", when(is_contaminated, col("clean_text")).otherwise(col("text"))
        ),
        is_contaminated,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per segment with its token ids and their checksum."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line in a dedicated Spark session."""
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the pieces of the packed sequences"
    )
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Test the corpus pipeline end to end on synthetic documents, and each stage in isolation on edge cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from offerlake.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCS,
    collect_multiset,
    make_doc,
    replace_random_words,
    create_docs_df,
    generate_prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = " ".join(generate_prose("benchmark", 30).split())
COOKIE_NOTICE = "This site uses cookies."


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        make_doc(n, f"{generate_prose(n, 200)}\n{COOKIE_NOTICE}", source=f"site{n}")
        for n in range(12)
    ]
    docs += [
        make_doc(20, generate_prose(20, 300)),
        make_doc(21, generate_prose(20, 300)),
        make_doc(22, replace_random_words(generate_prose(20, 300), 0, 2)),
    ]
    docs += [
        make_doc(
            30,
            f"{generate_prose(30, 100)}\n{BENCHMARK_ITEM}\n{generate_prose(31, 100)}",
        ),
        make_doc(31, BENCHMARK_ITEM),
    ]
    docs += [
        make_doc(40, " | ".join(generate_prose(40, 100).split())),
        make_doc(41, "buy now " * 50),
        make_doc(42, None),
    ]
    create_docs_df(spark, docs).write.parquet(f"{base_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{base_dir}/benchmark.parquet")
    return str(base_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.toArrow().schema == DOCUMENT_SCHEMA
        assert docs_df.where("n_chars != length(text)").isEmpty()
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    quality_filtered, without_boilerplate, deduplicated, decontaminated = stage_outputs
    assert (
        quality_filtered.keys()
        == without_boilerplate.keys()
        == {*range(12), 20, 21, 22, 30, 31}
    )
    assert [
        doc_id for doc_id, text in without_boilerplate.items() if COOKIE_NOTICE in text
    ] == [0]
    assert deduplicated.keys() == quality_filtered.keys() - {21, 22}
    assert (
        decontaminated.pop(30)
        == f"{generate_prose(30, 100)}\n\n{generate_prose(31, 100)}"
    )
    assert decontaminated == {
        doc_id: text for doc_id, text in deduplicated.items() if doc_id < 30
    }
    assert {row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()} == {
        *decontaminated,
        30,
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [9001, 9002, 9003, 9004, 9005, 9006, 9007, 9008, 9012]),
        ("line_dedup", []),
        ("near_dedup", [9002, 9003, 9010]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    # The text is deliberately invalid UTF-8.
    invalid_utf8_df = create_docs_df(spark, [make_doc(9012, "")]).withColumn(
        "text", lit(b"caf\xe9 \xff").cast("string")
    )
    result_df = materialize(
        stage(
            spark,
            with_conflicting_columns(
                create_docs_df(spark, EDGE_CASE_DOCS).union(invalid_utf8_df), "n_hit"
            ),
            corpus_dir,
        )
    )
    expected = Counter(
        (row["doc_id"],) for row in [*EDGE_CASE_DOCS, make_doc(9012, "")]
    ) - Counter((n,) for n in dropped)
    assert (
        collect_multiset(
            result_df.where("start = 0") if name == "packing" else result_df, "doc_id"
        )
        == expected
    )
    assert name == "packing" or result_df.columns == DOCUMENT_SCHEMA.names
    assert stage(spark, create_docs_df(spark, []), corpus_dir).collect() == []

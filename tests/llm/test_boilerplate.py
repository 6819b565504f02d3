"""Test cross-site boilerplate removal against in-memory counts of distinct sites per line."""

from collections import Counter, defaultdict

from offerlake.llm.boilerplate import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    make_doc,
    create_docs_df,
    with_conflicting_columns,
)

BOILERPLATE_DOCS = [
    make_doc(
        n, f"own {n}\n  Accept cookies\r\n\nmenu\nAccept cookies", source=f"site{n}"
    )
    for n in range(1, 4)
]


def test_removes_only_lines_meeting_site_threshold(spark, either_route):
    docs = (
        BOILERPLATE_DOCS
        + EDGE_CASE_DOCS
        + [
            make_doc(10 + n, "one site's footer\ntwo sites", source="big")
            for n in range(50)
        ]
    )
    docs += [
        make_doc(4, "two sites\nmenu", source="small"),
        make_doc(5, "two sites\nmenu", source=None),
        make_doc(None, "menu"),
    ]
    docs += [
        make_doc(6, "menu\nfirst"),
        make_doc(6, "second\nmenu"),
        make_doc(6, "second\nmenu"),
        make_doc(7, "menu\nx\n" * 20_000),
    ]
    sites_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc["text"] or "").split("\n"):
            sites_by_line[line.strip(" \t\v\f\r")] |= {doc["source"]} - {None}
    boilerplate_lines = {
        line for line in sites_by_line if line and len(sites_by_line[line]) >= 3
    }
    assert boilerplate_lines == {"Accept cookies", "menu"}
    expected = Counter()
    for doc in docs:
        lines = (doc["text"] or "").split("\n")
        clean_lines = [
            line for line in lines if line.strip(" \t\v\f\r") not in boilerplate_lines
        ]
        expected[
            doc["doc_id"],
            doc["text"] and "\n".join(clean_lines),
            doc["source"],
            len(lines) - len(clean_lines),
            "mine",
        ] += 1
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(
            create_docs_df(spark, docs), "line", "doc", "n_lines_removed"
        ),
        min_sites=3,
    )
    assert (
        collect_multiset(
            cleaned_df, "doc_id", "text", "source", "n_lines_removed", "_cuts"
        )
        == expected
    )


def test_keep_first_preserves_boilerplate_in_first_document(spark, either_route):
    cleaned_df = remove_boilerplate(
        create_docs_df(spark, BOILERPLATE_DOCS), min_sites=3, keep_first=True
    )
    assert sorted(collect_multiset(cleaned_df, "doc_id", "text")) == [
        (1, BOILERPLATE_DOCS[0]["text"]),
        (2, "own 2\n"),
        (3, "own 3\n"),
    ]


def test_filter_on_long_cleaned_text_runs_in_linear_time(spark):
    docs_df = create_docs_df(
        spark, [*BOILERPLATE_DOCS, make_doc(9, "menu\n" + "kept\n" * 300_000)]
    )
    assert collect_multiset(
        remove_boilerplate(docs_df, min_sites=3).where("length(text) = 1500000"),
        "doc_id",
    ) == {(9,): 1}


def test_falls_back_to_exact_counts_near_threshold(spark):
    """Line ``n`` appears on ``n`` sites, and the sketch precision is too low to distinguish 199 from 200."""
    docs = [
        make_doc(
            site,
            "\n".join(f"line {n}" for n in range(site + 1, 501)),
            source=f"s{site}",
        )
        for site in range(500)
    ]
    rows = find_boilerplate_lines(
        hash_lines(create_docs_df(spark, docs)), min_sites=200, sketch_bits=7
    ).collect()
    assert len(rows) == 301
    assert min(row.n_sites for row in rows if row.is_exact) == 200
    assert 100 < sum(not row.is_exact for row in rows) < 300


def test_handles_empty_table(spark):
    assert remove_boilerplate(create_docs_df(spark, [])).collect() == []

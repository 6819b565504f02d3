"""Test WARC archives and their index: round trips, parsing with an independent reader, and index lookups."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from offerlake.llm import warc
from offerlake.llm.capture_index import (
    build_index,
    find_captures,
    find_site_captures,
    url_key,
)
from offerlake.llm.warc import read_captures, write_archives
from tests.llm.corpus import collect_multiset, generate_prose, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
# Synthetic pages. Some deliberately mimic WARC record headers in their URL or payload.
PAGES = [
    *(
        (n, f"https://site{n % 7}.example.com/{n}", f"<p>{n % 40} é</p>")
        for n in range(100)
    ),
    *((100 + n, "https://hot.example.org/", f"<p>version {n}</p>") for n in range(60)),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "http://example.com/a b\r\nWARC-Type: ż",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (203, "http://example.com.evil.test/", generate_prose("long", 300_000)),
    (204, "http://examples.com/", "twice"),
    (204, "http://examples.com/", "twice"),
    (None, "http://example.com:8080/no-id", "twice"),
]


def expected_records() -> Counter:
    first_id_by_payload, records = {}, Counter()
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records[
            page_id,
            url,
            *type_and_reference,
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            payload,
        ] += 1
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    captures_df = write_archives(
        spark.createDataFrame(PAGES, SCHEMA), f"{archive_dir}/warc", file_bytes=5000
    )
    build_index(captures_df, f"{archive_dir}/index", block_lines=4)
    return archive_dir


def test_all_pages_round_trip_through_index(spark, tmp_path, either_route):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(PAGES, SCHEMA), "sha1", "first", "digest", "key"
    )
    parts = build_index(
        write_archives(pages_df, f"{tmp_path}/warc"), f"{tmp_path}/index", block_lines=3
    ).collect()
    assert all(
        prev_part.last_key <= next_part.first_key
        for prev_part, next_part in zip(sorted(parts), sorted(parts)[1:])
    )
    records_df = read_captures(
        find_captures(pages_df, f"{tmp_path}/index"), f"{tmp_path}/warc"
    )
    assert collect_multiset(records_df, *records_df.columns) == expected_records()


def test_task_retries_do_not_lose_or_duplicate_records(spark, tmp_path, monkeypatch):
    original_write_files = warc._write_files

    def fail_on_first_attempt(*args):
        for captures in original_write_files(*args):
            yield captures
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    monkeypatch.setattr(warc, "_write_files", fail_on_first_attempt)
    captures_df = write_archives(
        spark.createDataFrame(PAGES, SCHEMA), str(tmp_path), file_bytes=3000
    )
    records_df = read_captures(captures_df, str(tmp_path))
    assert collect_multiset(records_df, *records_df.columns) == expected_records()
    assert collect_multiset(captures_df, "record.filename").keys() == {
        (path.name,) for path in tmp_path.iterdir()
    }


def test_files_are_well_formed_for_a_sequential_reader(archive):
    records = []
    for path in (archive / "warc").iterdir():
        with gzip.open(path) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records.append(
                    headers | {"block": stream.read(int(headers["Content-Length"]))}
                )
                assert stream.read(4) == b"\r\n\r\n"
    type_counts = Counter(record["WARC-Type"] for record in records)
    assert type_counts.pop("warcinfo") > 8
    assert type_counts == Counter(record[2] for record in expected_records().elements())
    responses = {
        record["WARC-Record-ID"]: record
        for record in records
        if record["WARC-Type"] == "response"
    }
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        assert (
            responses[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )
        assert revisit["block"].partition(b"\r\n\r\n")[2] == b""


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://www.Blog.example.com/a/?y=2&x=1#top": "com,example,blog)/a?x=1&y=2",
        "http://user@example.com:80": "com,example)/",
        "http://example.com:8080/a b": "com,example)/:8080/a%20b",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_index_lookups_return_only_matching_captures(spark, archive):
    def find_page_ids(lookup_fn, column: str, *values: str) -> Counter:
        return collect_multiset(
            lookup_fn(
                spark.createDataFrame([(value,) for value in values], [column]),
                f"{archive}/index",
            ),
            "page_id",
        )

    urls = (
        "http://WWW.hot.example.org",
        "https://site3.example.com/10",
        "http://a.a/",
        "http://z.zz/",
    )
    assert find_page_ids(find_captures, "url", *urls) == Counter(
        (n,) for n in (10, *range(100, 160))
    )
    assert find_page_ids(find_site_captures, "domain", "example.com") == Counter(
        (n,) for n in (*range(100), 202, None)
    )


def test_small_payloads_skip_deduplication_and_rerun_adds_no_files(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "é"), (2, "b", "é"), (3, "c", "x"), (4, "d", "x")], SCHEMA
    )
    captures_df = write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    files = set(tmp_path.iterdir())
    assert collect_multiset(
        captures_df.where("record_type = 'revisit'"), "page_id"
    ) == {(2,): 1}
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    assert set(tmp_path.iterdir()) == files


def test_read_raises_on_payload_digest_mismatch(spark, archive):
    urls_df = spark.createDataFrame([("https://hot.example.org/",)], ["url"])
    captures_df = find_captures(urls_df, f"{archive}/index")
    first_capture, second_capture = captures_df.take(2)
    mismatched_df = spark.createDataFrame(
        [first_capture.asDict() | {"payload": second_capture.payload}],
        captures_df.schema,
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_captures(mismatched_df, f"{archive}/warc").collect()


def test_handles_empty_input(spark, tmp_path):
    pages_df = spark.createDataFrame(PAGES[:1], SCHEMA)
    build_index(
        write_archives(pages_df.limit(0), f"{tmp_path}/warc"), f"{tmp_path}/index"
    )
    assert (
        read_captures(
            find_captures(pages_df, f"{tmp_path}/index"), f"{tmp_path}/warc"
        ).collect()
        == []
    )

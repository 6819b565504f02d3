"""Test indexing of existing WARC archives. All crawler records, including the malformed ones, are synthetic."""

import gzip
from random import Random

import pytest

from offerlake.llm.capture_index import build_index, find_site_captures
from offerlake.llm.warc import read_captures, scan_archives, write_archives
from tests.llm.corpus import collect_multiset

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n"


def make_warc_record(
    record_type: str, url: str, block: bytes, digest: str | None = None
) -> bytes:
    headers = [
        f"warc-type:{record_type}",
        f"WARC-Target-URI: <{url}>",
        f"Content-Length: {len(block)}",
    ]
    headers += ["Content-Type: application/http;msgtype=response"] * block.startswith(
        HTTP_HEADERS
    )
    headers += [f"WARC-Payload-Digest: {digest}"] * bool(digest)
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_scanned_captures_match_written_captures(spark, tmp_path):
    pages = [
        (
            n,
            f"https://example.com/{n}" if n else None,
            f"page {n % 7}" if n % 5 else None,
        )
        for n in range(60)
    ]
    archive_dir = str(tmp_path / "my archive")
    written_df = write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string"),
        archive_dir,
    )
    assert collect_multiset(
        scan_archives(spark, archive_dir), *written_df.columns
    ) == collect_multiset(written_df, *written_df.columns)


def test_indexes_and_reads_external_crawler_archives(spark, tmp_path):
    large_payload = Random(0).randbytes(100_000)
    crawl_dir = tmp_path / "crawl"
    files = {
        "first.warc.gz": [
            make_warc_record(
                "request", "http://example.com/a", b"GET /a HTTP/1.1\r\n\r\n"
            ),
            make_warc_record(
                "response",
                "http://example.com/a",
                HTTP_HEADERS + large_payload,
                "sha256:one",
            ),
            make_warc_record("response", "ftp://example.com/b", b"no\r\n\r\nheader"),
            make_warc_record(
                "response", "http://example.org/", HTTP_HEADERS + b"another site"
            ),
        ],
        "later/second.warc.gz": [
            make_warc_record(
                "revisit", "http://blog.example.com/c", HTTP_HEADERS, "sha256:one"
            ),
            make_warc_record(
                "revisit", "http://example.com/lost", HTTP_HEADERS, "sha256:other"
            ),
        ],
        "later/empty.warc.gz": [],
    }
    (crawl_dir / "later").mkdir(parents=True)
    assert scan_archives(spark, str(crawl_dir)).collect() == []
    for name, records in files.items():
        (crawl_dir / name).write_bytes(b"".join(map(gzip.compress, records)))

    build_index(scan_archives(spark, str(crawl_dir)), str(tmp_path / "index"))
    captures_df = find_site_captures(
        spark.createDataFrame([("example.com",)], ["domain"]), str(tmp_path / "index")
    )
    assert collect_multiset(
        read_captures(captures_df, str(crawl_dir)), "url", "record_type", "payload"
    ) == {
        ("http://example.com/a", "response", large_payload): 1,
        ("ftp://example.com/b", "response", b"no\r\n\r\nheader"): 1,
        ("http://blog.example.com/c", "revisit", large_payload): 1,
        ("http://example.com/lost", "revisit", None): 1,
    }


@pytest.mark.parametrize(
    ("n_records", "end", "message"),
    [(1, -5, "breaks off"), (2, None, "exactly one record")],
)
def test_scan_rejects_files_that_do_not_support_range_reads(
    spark, tmp_path, n_records, end, message
):
    (tmp_path / "bad.warc.gz").write_bytes(
        gzip.compress(
            n_records * make_warc_record("response", "http://a.test/", HTTP_HEADERS)
        )[:end]
    )
    with pytest.raises(Exception, match=message):
        scan_archives(spark, str(tmp_path))

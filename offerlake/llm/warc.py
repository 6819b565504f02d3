"""Read and write web pages as WARC/1.1 archives (ISO 28500) with payload deduplication.

Each record is a separate gzip member, so it can be read by byte range. Writing returns a capture index
with those ranges. Only files listed in the index belong to the archive. Scanning builds the same index
for files written by a crawler.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    shiftright,
    struct,
    substr,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerlake.llm.archive_files import Folder, deflate, inflate
from offerlake.llm.words import chunks, iter_rows, each_value, to_utf8_bytes
from offerlake.operators.skew import lookup_join
from offerlake.sources.files import qualify_path
from offerlake.sources.scratch import materialize

TARGET_FILE_BYTES = 1 << 30
UNKNOWN_CAPTURE_TIME = datetime.fromtimestamp(0, UTC)

# Constants defined by the WARC standard.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_END = b"\r\n\r\n"

_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_FALLBACK_URL = "about:blank"
_FILE_RECORDS, _SCANNED_AT_ONCE = 100_000, 10_000
_BASE32_SHA1 = re.compile("[A-Z2-7]{32}")

_TEXT, _LONG = pa.string(), pa.int64()
_RECORD_INDEX_SCHEMA = pa.schema(
    dict(
        page_id=_LONG,
        url=_TEXT,
        record_type=_TEXT,
        digest=_TEXT,
        filename=_TEXT,
        offset=_LONG,
        length=_LONG,
    )
)
_RECORD_SCHEMA = pa.schema(
    dict(
        page_id=_LONG,
        url=_TEXT,
        record_type=_TEXT,
        refers_to=_LONG,
        payload_digest=_TEXT,
        payload=pa.binary(),
    )
)


def _encode_base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_END


def _serialize_record(fields: dict, block: bytes) -> bytes:
    return deflate(
        _serialize_header(_WARC_VERSION, fields | {"Content-Length": len(block)})
        + block
        + _HEADER_END
    )


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: bytes | None) -> str:
    return quote(url or _FALLBACK_URL, safe=_URI_SAFE_CHARS)


def _build_page_record(page: dict, digest: str, date: str) -> bytes:
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page["html"]),
        },
    )
    if page["record_type"] == "response":
        return _serialize_record(fields, http_header + page["html"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(page["first_id"], page["first_url"], digest),
        "WARC-Refers-To-Target-URI": _encode_target_uri(page["first_url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields | revisit_fields, http_header)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields, keyed by lowercase name, and its content block without any HTTP header."""
    header, _, body = record.partition(_HEADER_END)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    length = int(fields["content-length"])
    if len(body) < length or body[length:].strip():
        raise ValueError(
            "A gzip member of the archive does not hold exactly one record"
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, body[:length].partition(_HEADER_END)[2] if is_http else body[:length]


def _get_page_id(fields: dict[str, str]) -> int | None:
    return int(fields["page-id"]) if "page-id" in fields else None


def _get_header_digest(fields: dict[str, str]) -> str:
    return fields.get("warc-payload-digest", "").removeprefix("sha1:")


def _write_files(
    uri: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        dict(zip(batch.schema.names, row))
        for batch in batches
        for row in zip(*map(each_value, batch.columns))
    )

    def serialize_file(start_page: dict, index_entries: list[dict]) -> Iterator[bytes]:
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _make_record_id(
                start_page["page_id"], start_page["sha1"]
            ),
        }
        warcinfo |= {"WARC-Date": date, "Content-Type": "application/warc-fields"}
        yield (
            member := _serialize_record(
                warcinfo, b"software: offerlake\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        offset = len(member)
        for page in chain([start_page], pages):
            digest = _encode_base32(page["sha1"])
            url = None if page["url"] is None else page["url"].decode(errors="replace")
            yield (member := _build_page_record(page, digest, date))
            capture = {
                "page_id": page["page_id"],
                "url": url,
                "record_type": page["record_type"],
                "digest": digest,
            }
            index_entries.append(capture | {"offset": offset, "length": len(member)})
            offset += len(member)
            if offset >= file_bytes or len(index_entries) == _FILE_RECORDS:
                return

    for first_page in pages:
        captures = []
        filename = Folder(uri).write(serialize_file(first_page, captures), ".warc.gz")
        yield pa.RecordBatch.from_pylist(
            [capture | {"filename": filename} for capture in captures],
            _RECORD_INDEX_SCHEMA,
        )


def _resolve_payload_locations(records: DataFrame) -> DataFrame:
    """Add each record's ``payload`` location. A revisit resolves to a response with the same digest."""
    records = materialize(records).select(
        "page_id",
        "url",
        "record_type",
        "digest",
        struct("filename", "offset", "length").alias("record"),
    )
    is_response = col("record_type") == "response"
    response_location = when(is_response, col("record"))
    payloads = records.groupBy("digest").agg(
        F.min(response_location).alias("payload"),
        bool_or(~is_response).alias("is_revisited"),
    )
    revisited_payloads = payloads.where("is_revisited").select("digest", "payload")
    captures = lookup_join(
        records, revisited_payloads, ["digest"], spread_by=["record"]
    )
    return captures.select(
        *records.columns, coalesce(response_location, "payload").alias("payload")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to ``folder``, which must be shared by all executors.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the first page by ID (nulls last), then URL, is written as a response and the rest as revisits.
    Exact duplicates of that first page are also responses. A missing URL is archived as ``about:blank``.

    Returns one capture per row: ``page_id``, ``url``, ``record_type``, ``digest``, and the filename, offset and
    length of both its ``record`` and the record containing its ``payload``. Other input columns are dropped.
    """
    url = col("url").cast("string").cast("binary")
    html = to_utf8_bytes("html")
    pages = pages.select(
        col("page_id").cast("long"), url.alias("url"), html.alias("html")
    )
    pages = pages.withColumn("sha1", unhex(F.sha1("html")))
    sort_key = struct(col("page_id").isNull().alias("is_last"), "page_id", "url")
    by_digest = pages.where(octet_length("html") >= min_revisit_bytes).groupBy("sha1")
    originals = (
        by_digest.agg(F.min(sort_key).alias("first"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    records = lookup_join(
        pages, originals, ["sha1"], spread_by=["page_id", "url"]
    ).select(
        *pages.columns,
        when(sort_key != col("first"), "revisit")
        .otherwise("response")
        .alias("record_type"),
        col("first.page_id").alias("first_id"),
        col("first.url").alias("first_url"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, qualify_path(pages.sparkSession, folder), date, file_bytes
    )
    return _resolve_payload_locations(
        records.mapInArrow(write_partition, from_arrow_schema(_RECORD_INDEX_SCHEMA))
    )


def _scan_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_file(filename: str) -> Iterator[dict]:
        for offset, length, record in Folder(uri).members(filename):
            fields, payload = _parse_record(record)
            if fields.get("warc-type") == "response":
                digest = _get_header_digest(fields) or _encode_base32(
                    hashlib.sha1(payload).digest()
                )
            elif fields.get("warc-type") == "revisit":
                digest = _get_header_digest(fields) or None
            else:
                continue
            url = fields.get("warc-target-uri", _FALLBACK_URL).strip("<>")
            capture = {
                "page_id": _get_page_id(fields),
                "url": None if url == _FALLBACK_URL else url,
                "digest": digest,
            }
            yield capture | dict(
                record_type=fields["warc-type"],
                filename=filename,
                offset=offset,
                length=length,
            )

    captures = (
        capture for (filename,) in iter_rows(batches) for capture in scan_file(filename)
    )
    for capture_batch in batched(captures, _SCANNED_AT_ONCE):
        yield pa.RecordBatch.from_pylist(capture_batch, _RECORD_INDEX_SCHEMA)


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively scan the ``.warc.gz`` files in ``folder`` and return a capture index as in ``write_archives``.

    Files are streamed and must be compressed per record; a corrupt file raises an error. Only responses
    and revisits are indexed. A revisit whose original is not found in any file has a null ``payload``.
    """
    uri = qualify_path(spark, folder)
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    filenames = files.select(
        substr("path", lit(len(uri.rstrip("/")) + 2)).alias("filename")
    )
    return _resolve_payload_locations(
        filenames.mapInArrow(
            partial(_scan_files, uri), from_arrow_schema(_RECORD_INDEX_SCHEMA)
        )
    )


def _read_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)

    @lru_cache(4)
    def read_record(
        filename: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        return _parse_record(inflate(folder.read(filename, offset, length)))

    def read_capture(capture: dict) -> dict:
        fields, _ = read_record(**capture["record"])
        record = {
            "page_id": _get_page_id(fields),
            "url": capture["url"],
            "record_type": fields["warc-type"],
        }
        if capture["payload"] is None:
            return record
        original_fields, payload = read_record(**capture["payload"])
        digest = _encode_base32(hashlib.sha1(payload).digest())
        header_digest = _get_header_digest(fields)
        if header_digest != digest and _BASE32_SHA1.fullmatch(header_digest):
            raise ValueError(
                f"The payload of the record at {capture['record']} does not match its digest"
            )
        refers_to = (
            _get_page_id(original_fields) if fields["warc-type"] == "revisit" else None
        )
        return record | {
            "refers_to": refers_to,
            "payload_digest": digest,
            "payload": payload,
        }

    records = (
        read_capture(capture) for batch in batches for capture in batch.to_pylist()
    )
    for chunk in chunks(records, size=lambda record: len(record.get("payload", b""))):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records in ``captures`` by byte range, resolving each revisit to its original payload.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page ID), ``payload_digest``
    (base32 SHA-1) and ``payload``. The last three are null for a revisit without an original. Raises an error
    if a record is corrupt or its payload does not match the base32 SHA-1 in its header.
    """
    # Index rows are much smaller than their records, so use a fixed partition count, keyed by file and offset range.
    n_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = captures.repartition(
        n_partitions, "record.filename", shiftright("record.offset", 18)
    )
    sorted_captures = partitioned.sortWithinPartitions("record").select(
        "url", "record", "payload"
    )
    read_partition = partial(_read_records, qualify_path(captures.sparkSession, folder))
    return sorted_captures.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))

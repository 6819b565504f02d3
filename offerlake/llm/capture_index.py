"""A two-level index of archived captures by URL.

Captures are sorted by a key that starts with the reversed host, so that a site and its subdomains are adjacent,
and stored as text lines in gzip blocks. Each part file has a sparse block index with one entry per block, and a
table lists the parts. A lookup binary-searches the parts, then one block index, and reads only the byte ranges
of the blocks that can contain its key. A URL with very many captures simply spans many blocks and parts.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    trim,
    when,
)

from offerlake.llm.archive_files import Folder, deflate, inflate
from offerlake.llm.words import iter_rows, each_value
from offerlake.sources.files import qualify_path, overwrite_table
from offerlake.sources.scratch import materialize

BLOCK_LINES = 1000
PART_BLOCKS = 10_000
# The parts table is sent to every lookup task. With full parts, this limit allows 10**12 captures in total.
MAX_PARTS = 100_000

_LOCATION_TYPE = "struct<filename: string, offset: long, length: long>"
_CAPTURE_SCHEMA = f"page_id long, url string, record_type string, digest string, record {_LOCATION_TYPE}, payload {_LOCATION_TYPE}"
_PARTS_SCHEMA = "first_key binary, last_key binary, blocks string, directory string"
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """The sort key of an address: ``https://www.Blog.example.com/a?y=2&x=1#top`` gives ``com,example,blog)/a?x=1&y=2``.

    Case, scheme, user, ``www``, the usual ports, the order of parameters and the fragment make no difference.
    """
    normalized_url = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20"
    )
    host, path, query = (
        regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        lit(")/"),
        btrim(path, lit("/")),
        when(
            query != "",
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&")),
        ).otherwise(""),
    )


def _write_parts(
    uri: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = batched(iter_rows(batches), block_lines)

    def compress_part(
        initial_block: tuple, block_index: list[bytes]
    ) -> Iterator[bytes]:
        offset = 0
        for block in chain([initial_block], islice(blocks, PART_BLOCKS - 1)):
            yield (
                gzip_member := deflate(b"".join(b"%s %s\n" % line for line in block))
            )
            block_index.append(
                b"%s %s %d %d\n" % (block[0][0], block[-1][0], offset, len(gzip_member))
            )
            offset += len(gzip_member)

    for first_block in blocks:
        folder, index_entries = Folder(uri), []
        files = [
            folder.write(compress_part(first_block, index_entries), ".cdx.gz"),
            folder.write(index_entries, ".idx"),
        ]
        part = [index_entries[0].split()[0], index_entries[-1].split()[1], *files]
        yield pa.record_batch(
            [[value] for value in part],
            ["first_key", "last_key", "blocks", "directory"],
        )


def build_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Build an index in ``folder`` of the ``captures`` of written or scanned archives, and return its parts table.

    The parts table is written last and readers use only the files it lists, so an interrupted build is never read.
    """
    capture_json = to_json(
        struct("page_id", "url", "record_type", "digest", "record", "payload")
    )
    lines = captures.select(
        url_key(col("url")).cast("binary").alias("key"),
        capture_json.cast("binary").alias("capture"),
    )
    write_parts = partial(
        _write_parts, qualify_path(captures.sparkSession, folder), block_lines
    )
    return overwrite_table(
        lines.orderBy("key", "capture").mapInArrow(write_parts, _PARTS_SCHEMA),
        folder,
        "parts",
    )


def _find_overlapping_ranges(
    first_keys: Sequence[bytes], last_keys: Sequence[bytes], low: bytes, high: bytes
) -> range:
    """Return the indices of the sorted key ranges that overlap ``[low, high)``."""
    return range(bisect_left(last_keys, low), bisect_left(first_keys, high))


def _search_parts(
    uri: str, files: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)

    @lru_cache(1)
    def read_block_index(part_no: int) -> list[tuple[bytes, ...]]:
        return list(zip(*map(bytes.split, folder.read(files[part_no][1]).splitlines())))

    @lru_cache(4)
    def read_block(part_no: int, block_no: int) -> list[tuple[bytes, ...]]:
        _, _, offsets, lengths = read_block_index(part_no)
        lines = inflate(
            folder.read(
                files[part_no][0], int(offsets[block_no]), int(lengths[block_no])
            )
        ).splitlines()
        return list(zip(*(line.split(b" ", 1) for line in lines)))

    def scan_range(part_no: int, low: bytes, high: bytes) -> Iterator[bytes]:
        for block_no in _find_overlapping_ranges(
            *read_block_index(part_no)[:2], low, high
        ):
            keys, captures = read_block(part_no, block_no)
            yield from captures[bisect_left(keys, low) : bisect_left(keys, high)]

    requests = iter_rows(batches)
    for matches in batched(
        (capture for request in requests for capture in scan_range(*request)),
        BLOCK_LINES,
    ):
        yield pa.record_batch([pa.array(matches, pa.string())], ["capture"])


def _lookup_key_ranges(key_ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures in ``key_ranges``, whose two columns are an inclusive lower and an exclusive upper key."""
    spark = key_ranges.sparkSession
    parts = sorted(
        map(
            tuple,
            spark.read.schema(_PARTS_SCHEMA)
            .parquet(f"{folder}/parts")
            .take(MAX_PARTS + 1),
        )
    )
    if len(parts) > MAX_PARTS:
        raise ValueError(
            f"The index in {folder} has over {MAX_PARTS} parts: build it with fewer shuffle partitions"
        )
    first_keys, last_keys = ([bytes(part[bound]) for part in parts] for bound in (0, 1))

    @arrow_udf("array<int>")
    def find_overlapping_parts(lows: pa.Array, highs: pa.Array) -> pa.Array:
        part_ranges = map(
            partial(_find_overlapping_ranges, first_keys, last_keys),
            each_value(lows),
            each_value(highs),
        )
        return pa.array(map(list, part_ranges), pa.list_(pa.int32()))

    distinct_ranges = (
        key_ranges.toDF("low", "high")
        .selectExpr("binary(low) AS low", "binary(high) AS high")
        .distinct()
    )
    requests = materialize(
        distinct_ranges.select(
            explode(find_overlapping_parts("low", "high")).alias("part"), "low", "high"
        )
    )
    search_parts = partial(
        _search_parts, qualify_path(spark, folder), [part[2:] for part in parts]
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_requests = requests.repartitionByRange(
        n_partitions, "part", "low"
    ).sortWithinPartitions("part", "low")
    return sorted_requests.mapInArrow(search_parts, "capture string").select(
        inline(array(from_json("capture", _CAPTURE_SCHEMA)))
    )


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Return each capture that matches a ``url`` on ``url_key``, once. A null ``url`` matches captures without a URL."""
    key = url_key(col("url"))
    return _lookup_key_ranges(urls.select(key, concat(key, lit("\0"))), folder)


def find_site_captures(domains: DataFrame, folder: str) -> DataFrame:
    """Return all captures of each ``domain`` and its subdomains, once per listed domain that they match."""
    host = substring_index(url_key(col("domain")), ")", 1)
    # The host is followed by ")" before a path or "," before a subdomain; "-" is the first character to sort after both.
    return _lookup_key_ranges(
        domains.select(concat(host, lit(")")), concat(host, lit("-"))), folder
    )

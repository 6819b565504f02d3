"""Extract columns from a DataFrame of HTML pages using selectors.

Each page is parsed once, in Arrow batches, to get the raw text for all fields. Spark expressions then
handle fallbacks, filtering, splitting and concatenation.

    article = tag("article")
    extract_fields(pages, {"headline": first_text(tag("h1").child_of(article), tag("title"))}, ["url"])
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from offerlake import schemas
from offerlake.functions.text import empty_to_null, distinct_non_null
from offerlake.operators import markup
from offerlake.operators.markup import Probe, Selector, read_page, build_tag_parser
from offerlake.operators.skew import repartition_for_parallelism
from offerlake.session import limit_arrow_batch_size

# Serialize the HTML parser with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# As Python objects, extracted values use several times the memory of their pages. Flush them once the parsed pages,
# plus any values that exceed their page's size, reach this many bytes.
_BATCH_BYTES = 1 << 20

_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
# Matches one comma-separated entry, excluding leading and trailing whitespace.
_LIST_ENTRY_PATTERN = rf"[^,{_WHITESPACE_CHARS}](?:[^,]*[^,{_WHITESPACE_CHARS}])?"


@dataclass(frozen=True)
class Field:
    """A column to extract: ``probes`` read raw values from the page and ``finish`` combines them into a column."""

    probes: Sequence[Probe]
    finish: Callable[..., Column] = lambda values: values


def _null_if_empty(entries: Column) -> Column:
    return when(size(entries) > 0, entries)


def first_text(*selectors: Selector) -> Field:
    """Extract the first non-empty text, trying the first match of each selector in order."""
    return Field(
        [Probe(s.first()) for s in selectors],
        lambda *texts: coalesce(*map(empty_to_null, texts)),
    )


def text_list(selector: Selector) -> Field:
    """Extract the non-empty text values of all matches, or null if there are none."""
    return Field(
        [Probe(selector)], lambda texts: _null_if_empty(array_remove(texts, ""))
    )


def tag_list(selector: Selector) -> Field:
    """Extract all matches, including empty ones, stripping inner markup: ``Py<b>Spark</b>`` becomes PySpark."""
    return Field([Probe(selector, glue="")])


def text_with_note(selector: Selector) -> Field:
    """Extract the first non-empty text, followed by the second in exactly one pair of parentheses."""

    def append_note(texts: Column) -> Column:
        text, note = (get(array_remove(texts, ""), i) for i in (0, 1))
        has_parens = note.startswith("(") & note.endswith(")")
        parenthesized_note = when(has_parens, note).otherwise(
            concat(lit("("), note, lit(")"))
        )
        return empty_to_null(concat_ws(" ", text, parenthesized_note))

    return Field([Probe(selector)], append_note)


def comma_list(*selectors: Selector, labels: Sequence[str] = ()) -> Field:
    """Extract comma-separated entries from the first matching selector (even if empty), after removing ``labels``."""

    def split_entries(*texts: Column) -> Column:
        text = coalesce(*texts)
        for label in labels:
            text = replace(text, lit(label))
        return _null_if_empty(regexp_extract_all(text, lit(_LIST_ENTRY_PATTERN), 0))

    return Field([Probe(selector.first()) for selector in selectors], split_entries)


def read_probes(
    pages: DataFrame, probes: Mapping[str, Probe], keep: Sequence[str]
) -> DataFrame:
    """Return each page's ``keep`` columns, one column per probe, and the names of failed probes in ``_failed``.

    Null ``html`` yields nulls. A failed probe also yields null, without affecting other probes or pages.
    """
    output_types = {
        name: schemas.STRING if probe.is_single else schemas.STRING_ARRAY
        for name, probe in probes.items()
    }
    output_types["_failed"] = schemas.STRING_ARRAY
    arrow_types = [to_arrow_type(dtype) for dtype in output_types.values()]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_tag = build_tag_parser(probes.values())
        for batch in batches:
            rows, n_bytes = [], 0
            for n_read, html in enumerate(batch["_html"], start=1):
                page = html.as_py() or b""
                row, row_bytes = read_page(page, probes, parse_tag)
                rows.append(row)
                n_bytes += len(page) + row_bytes
                if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                    keep_arrays = batch.slice(n_read - len(rows), len(rows)).columns[
                        :-1
                    ]
                    yield pa.record_batch(
                        [*keep_arrays, *map(pa.array, zip(*rows), arrow_types)],
                        [*keep, *output_types],
                    )
                    rows, n_bytes = [], 0

    limit_arrow_batch_size(pages.sparkSession)
    source = repartition_for_parallelism(
        pages.select(*keep, col("html").cast("binary").alias("_html"))
    )
    return source.mapInArrow(
        parse_batches, schemas.schema(source.schema[:-1], **output_types)
    )


def extract_fields(
    pages: DataFrame,
    fields: Mapping[str, Field],
    keep: Sequence[str],
    with_failures: bool = False,
) -> DataFrame:
    """Return one row per page, with its ``keep`` columns followed by the fields extracted from its ``html``.

    Values are never truncated. A field is null if extraction fails, for example when its text would exceed a
    gigabyte. Set ``with_failures`` to add a ``failed_fields`` column with the sorted names of those fields.
    """
    probe_names = {}
    for field in fields.values():
        for probe in field.probes:
            probe_names.setdefault(probe, f"_probe_{len(probe_names)}")
    probe_values = read_probes(
        pages, {name: probe for probe, name in probe_names.items()}, keep
    )

    def has_failed(field: Field) -> Column:
        return expr(
            " OR ".join(
                f"array_contains(_failed, '{probe_names[probe]}')"
                for probe in field.probes
            )
        )

    output_columns = [
        when(
            ~has_failed(field),
            field.finish(*(col(probe_names[probe]) for probe in field.probes)),
        ).alias(name)
        for name, field in fields.items()
    ]
    if with_failures:
        failures = array(
            *(when(has_failed(fields[name]), name) for name in sorted(fields))
        )
        output_columns.append(distinct_non_null(failures).alias("failed_fields"))
    return probe_values.select(*keep, *output_columns)

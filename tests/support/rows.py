"""Builders of small inputs. Every offer, employer and page here is made up for the tests."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

BASE_URL = "https://jobs.example.com"
RUN_DATE = date(2025, 10, 23)
# Deliberately malformed: each unclosed <li> contains all later ones, so the extracted text totals gigabytes.
LONG_UNCLOSED_LIST_HTML = (
    '<section data-test="section-responsibilities">' + "<li>some duty" * 22_000
)


def day(offset: int = 0) -> date:
    return RUN_DATE + timedelta(offset)


def link(offer_id, query: str = "") -> str:
    return f"{BASE_URL}/praca/job,oferta,{offer_id}{query}"


def card(offer_id, on: int = 0, **columns) -> dict:
    """Build a raw listing row dated ``on`` days after the run date."""
    position = {"search_id": 1, "page_no": 1, "card_pos": int(offer_id) % 1000}
    return {
        "title_raw": "Developer",
        "url": link(offer_id),
        "scrap_date": day(on),
        **position,
        **columns,
    }


def make_offer(offer_id, on: int = 0, **columns) -> dict:
    """Build a curated offer row loaded ``on`` days after the run date."""
    categories = dict.fromkeys(
        ("contract_type", "work_schedule", "position_level", "work_mode"), "unknown"
    )
    identifiers = {
        "offer_id": None if offer_id is None else str(offer_id),
        "url": link(offer_id),
    }
    dates = {"scrap_date": day(on), "batch_date": day(on)}
    return {
        **identifiers,
        **dates,
        **categories,
        "salary_type": "none",
        "salary_period": "unknown",
        **columns,
    }


def make_listing_page(
    fetch_id: int, page_no: int, offer_ids, on: int = 0, search_id: int = 1
) -> dict:
    """Build a listing page fetch with one card per offer ID. Pass ``None`` as ``offer_ids`` for a failed fetch."""
    cards = (
        f'<div data-test="default-offer"><a data-test="link-offer" href="/praca/job,oferta,{n}">Job {n}</a></div>'
        for n in offer_ids or ()
    )
    return {
        "fetch_id": fetch_id,
        "search_id": search_id,
        "scrap_date": day(on),
        "page_no": page_no,
        "fetched_at": datetime.combine(day(on), time(7)),
        "html": None if offer_ids is None else f"<main>{''.join(cards)}</main>",
    }


def make_detail_page(
    fetch_id: int, offer_id, title: str | None = "Developer", on: int = 0
) -> dict:
    """Build a detail page fetch. Pass ``None`` as ``title`` for a failed fetch."""
    html = None if title is None else f'<h1 data-test="text-positionName">{title}</h1>'
    return {
        "fetch_id": fetch_id,
        "url": link(offer_id),
        "fetched_at": datetime.combine(day(on), time(8)),
        "html": html,
    }


def _to_arrow(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts. Keys not in ``schema`` are ignored and missing keys become null."""
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def write_parquet(path: Path, rows, schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, schema), path)
    return str(path)

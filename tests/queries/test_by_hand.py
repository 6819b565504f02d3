"""Test report queries on small synthetic datasets against manually calculated results.

The cases cover ties, null versus empty values, month ends and exact thresholds.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from offerlake import schemas
from offerlake.queries import (
    intake,
    market,
    normalization,
    technologies,
    upkeep,
    warehouse,
)
from tests.support import odd_tables
from tests.support.compare import assert_same_rows
from tests.support.rows import card, day, make_detail_page, link, make_offer

PAY = "salary_equiv_monthly"
TAGS = "technologies_required"
TYPE = "specialization_general"
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
JAN_31 = date(2024, 1, 31)
FEB_29 = date(2024, 2, 29)
MAR_31 = date(2024, 3, 31)
ALIASES = [
    {"spelling": s, "technology": t}
    for s, t in {"js": "JavaScript", "c": "C", "c++": "C++", "go": "Go"}.items()
]


def offers(columns: str, *rows: tuple) -> list[dict]:
    """Build offers numbered from 1, with values for the space-separated ``columns``."""
    return [
        make_offer(number) | dict(zip(columns.split(), row, strict=True))
        for number, row in enumerate(rows, start=1)
    ]


def make_tagged_offers(*tag_strings: str) -> list[dict]:
    """Build one offer per string, treating each character as a required technology."""
    return offers(TAGS, *((list(tags),) for tags in tag_strings))


def make_listings(**days: list[int]) -> list[dict]:
    """Build one listing card per offer and day offset, e.g. ``id7=[0, 1]`` for offer 7."""
    return [
        card(key[2:], offset) for key, offsets in days.items() for offset in offsets
    ]


AD_CARD = card(0, 9, url="https://ads.example.com/")

CASES = []


def add_case(query, expected: list[tuple], **tables: list[dict]) -> None:
    CASES.append((query, tables, expected))


add_case(
    market.offers_per_company,
    offer_history=offers("company_name", ("A",), ("a",), ("",), (None,), ("A",))
    + [
        make_offer(1, -50, company_name="Old"),
        make_offer(2, url=link(2, "?later"), company_name="Tied"),
        make_offer(None),
    ],
    expected=[("A", 2), ("a", 1), ("", 1), (None, 1)],
)
add_case(
    market.posting_trend,
    offer_history=offers(
        "date_added", (MAR_31,), (MAR_31,), (APR,), (FEB_29,), (MAR,), (None,)
    ),
    expected=[("day", FEB_29, 1), ("day", MAR, 1), ("day", MAR_31, 2), ("day", APR, 1)]
    + [("week", date(2024, 2, 26), 2), ("week", date(2024, 3, 25), 2), ("week", APR, 1)]
    + [("month", FEB, 1), ("month", MAR, 3), ("month", APR, 1)],
)
add_case(
    market.work_terms_trend,
    offer_history=offers(
        "date_added work_mode",
        *[(JAN, "remote")] * 3,
        (JAN_31, "unknown"),
        (None, "office"),
    ),
    expected=[
        (JAN, "work_mode", "remote", 3, 0.75),
        (JAN, "work_mode", "unknown", 1, 0.25),
    ]
    + [
        (JAN, name, "unknown", 4, 1.0)
        for name in ("contract_type", "work_schedule", "position_level")
    ],
)
add_case(
    market.company_profiles,
    offer_history=offers(
        f"company_name location_city work_mode {PAY} date_added {TAGS}",
        ("A", "Łódź", "remote", 1.0, FEB, ["a", "a", "Z"]),
        ("A", "", "hybrid", 4.0, JAN, ["Z", "a", ""]),
        ("A", "Łódź", "remote", None, None, [""]),
        ("", None, "office", None, None, None),
        (None, "Opole", "office", 9.0, JAN, ["a"]),
    ),
    expected=[
        ("A", 3, 1, 2, 2, 2.5, JAN, FEB, "Z"),
        ("", 1, 0, 0, 0, None, None, None, None),
    ],
)
add_case(
    market.salary_benchmarks,
    offer_history=offers(
        f"{TYPE} {PAY}",
        *(("qa", salary) for salary in (10.0, 100.0, 10.0, 20.0, None)),
        (None, None),
    ),
    expected=[
        ("qa", "unknown", "unknown", 5, 4, 10.0, 15.0, 40.0),
        (None, "unknown", "unknown", 1, 0, *[None] * 3),
    ],
)
add_case(
    market.salary_by_city_technology,
    offer_history=offers(
        f"location_city {PAY} {TAGS}",
        ("Opole", 1.0, ["Go", "Go", "go", "", None]),
        ("Opole", 1e6, ["Go"]),
        ("Opole", None, ["Go"]),
        ("", 5.0, ["Go"]),
        (None, 5.0, ["Go"]),
    ),
    expected=[("Opole", "Go", 2, 500_000.5), ("Opole", "go", 1, 1.0)],
)
add_case(
    market.salary_report_from_enriched,
    enriched_offers=offers(
        f"location salary_raw salary_unit_raw {TAGS}",
        ("Prosta 1, OPOLE", "100–150 zł", "netto / godz.", ["Go"]),
        ("Opole", "10 000 zł", "brutto / mies.", ["Go"]),
        ("Opole", "99 000 zł", "brutto / mies.", ["Go"]),
    )
    + [make_offer(3, 1, location="Opole", technologies_required=["Go"])],
    expected=[("Opole", "Go", 2, 15_000.0)],
)
add_case(
    market.similar_offers,
    offer_history=offers(
        f"company_name position_level {TAGS}",
        ("A", "mid", ["a", "b"]),
        ("A", "mid", ["a", "b", "b"]),
        ("B", "mid", ["b", "c", "d"]),
        ("B", "senior", ["a", "b"]),
        (None, "mid", ["a", "b"]),
        ("C", "mid", ["e"]),
    ),
    expected=[
        ("1", 1, "3", 0.25),
        ("2", 1, "3", 0.25),
        ("3", 1, "1", 0.25),
        ("3", 2, "2", 0.25),
    ],
)

add_case(
    technologies.technology_trend,
    offer_history=offers(
        f"date_added {TAGS}",
        (JAN_31, ["a"]),
        (JAN, None),
        (FEB_29, ["a", "b"]),
        (APR, ["a"]),
    ),
    expected=[
        ("a", JAN, 1, 0.5, None),
        ("a", FEB, 1, 1.0, 0.5),
        ("b", FEB, 1, 1.0, 0.0),
        ("a", APR, 1, 1.0, None),
    ],
)
add_case(
    technologies.top_technologies,
    offer_history=offers(
        f"{TYPE} {TAGS}",
        ("qa", ["js", " JS ", *"zyxwvutsrq"]),
        ("qa", ["JavaScript"]),
        *[("qa", None)] * 2,
        (None, ["z"]),
    ),
    tech_aliases=ALIASES,
    expected=[
        ("qa", 1, "JavaScript", 2, 0.5),
        *(("qa", rank, tag, 1, 0.25) for rank, tag in enumerate("qrstuvwxy", 2)),
    ],
)
add_case(
    technologies.technology_premium,
    offer_history=offers(
        f"position_level {PAY} {TAGS}",
        ("mid", 2000.0, ["a"]),
        ("mid", 6000.0, None),
        ("mid", 1999.99, ["a", "b"]),
        ("senior", 200_000.0, ["a"]),
        ("senior", 200_000.01, ["a"]),
    ),
    expected=[("a", 2, 101_000.0, 0.75)],
)
add_case(
    technologies.technology_pairs,
    offer_history=make_tagged_offers("aZa", "Za", "a", "c", ""),
    expected=[("Z", "a", 2, 2, 3, 4 / 3, 2 / 3)],
)
add_case(
    technologies.technology_stacks,
    offer_history=make_tagged_offers(*["cba"] * 6, *["de"] * 5, *["f"] * 2989, ""),
    expected=[
        (list(stack), len(stack), 6, 0.002) for stack in ("ab", "ac", "bc", "abc")
    ],
)
add_case(
    technologies.technology_families,
    offer_history=make_tagged_offers(
        *["ab", "bc", "xy", "uv"] * 5, *["b"] * 15, *["y"] * 21, *["pq"] * 4
    ),
    expected=[
        ("a", 5, "b", 3),
        ("b", 25, "b", 3),
        ("c", 5, "b", 3),
        ("u", 5, "u", 2),
        ("v", 5, "u", 2),
    ]
    + [("x", 5, "x", 1), ("y", 26, "y", 1), ("p", 4, "p", 1), ("q", 4, "q", 1)],
)
add_case(
    normalization.lookup_technologies,
    offer_history=offers(
        TAGS, ([" JS ", "Zig", "JavaScript", "Zig", "\tjs", None],), ([" "],), (None,)
    )
    * 2,
    tech_aliases=ALIASES,
    expected=[
        (link(1), day(), ["JavaScript", "Zig", "\tjs"], 4),
        (link(2), day(), None, 0),
        (link(3), day(), None, 0),
    ],
)
add_case(
    normalization.skills_from_requirements,
    offer_history=offers(
        f"requirements_mandatory {TAGS}",
        (["C++/JS, js", "C++/JS, js", "jego C# go2", None], [" JS"]),
    ),
    tech_aliases=ALIASES,
    expected=[("1", "C++", 2, False), ("1", "JavaScript", 2, True)],
)

add_case(
    intake.dedup_listings,
    raw_listings=[
        card(7, page_no=2, url=link(7, "?s"), date_added_raw="later"),
        card(7),
        card(7),
        card("07", 1),
        AD_CARD,
    ],
    expected=[
        (day(0), "7", link(7), None, 1, 1, 7, 2, 2),
        (day(1), "07", link("07"), None, 1, 1, 7, 1, 1),
    ],
)
add_case(
    intake.missing_pages,
    raw_listings=make_listings(id1=[0, 1, 3], id2=[0], id3=[0]),
    offer_history=[make_offer(1, -45)],
    detail_pages=[
        make_detail_page(1, 2, None),
        make_detail_page(2, 2, None),
        make_detail_page(3, 3) | {"html": ""},
    ],
    expected=[
        (link(1), "1", day(1), day(3), 2, 0, "never_fetched"),
        (link(2), "2", day(), day(), 1, 2, "fetch_failed"),
    ],
)
add_case(
    intake.intake_coverage,
    raw_listings=make_listings(id1=[0, 1], id2=[0], id3=[0], id4=[0], id5=[1]),
    offer_history=[
        make_offer(1, -1),
        make_offer(1, 2),
        make_offer(2, 0),
        make_offer(3, 3),
        make_offer(3, 60),
        make_offer(None),
    ],
    expected=[(day(0), 4, 1, 2, 1, 1.5, 3), (day(1), 1, 0, 0, 1, None, None)],
)
add_case(
    intake.listing_spells,
    raw_listings=make_listings(id1=[0, 0, 5, 10], id2=[5]) + [AD_CARD],
    expected=[
        ("1", 1, day(0), day(5), 2, False),
        ("1", 2, day(10), day(10), 1, True),
        ("2", 1, day(5), day(5), 1, False),
    ],
)
add_case(
    intake.listing_survival,
    raw_listings=make_listings(id0=[0], id1=[1], id2=[1], id3=[2], id4=[2]),
    expected=[(1, 2, 2, 0.0)],
)
for newcomers in ([], make_listings(id8=[4], id9=[4])):
    add_case(
        intake.listing_survival,
        raw_listings=make_listings(
            id0=[0, 1], id1=[1], id2=[1, 2], id3=[3, 4], id4=[2, 3, 4]
        )
        + newcomers,
        expected=[(1, 4, 1, 0.75), (2, 2, 1, 0.375)],
    )
add_case(
    intake.listing_churn,
    raw_listings=make_listings(id1=[0, 5, 10], id2=[0], id3=[5]) + [AD_CARD],
    expected=[
        (day(0), 2, 2, 0, 0, 0),
        (day(5), 2, 1, 1, 0, 1),
        (day(9), 0, 0, 0, 0, 2),
        (day(10), 1, 0, 0, 1, 0),
    ],
)
add_case(
    intake.offer_lifecycle,
    raw_listings=make_listings(id1=[1], id2=[1], id3=[1], id4=[1], id6=[1, 3]),
    offer_history=offers(
        "valid_until", (day(3),), (day(1),), (day(0),), (day(-1),), (day(9),)
    )
    + [make_offer(1, -50)],
    expected=[
        ("1", day(1), day(1), day(3), day(-50), day(3), "withdrawn"),
        ("2", day(1), day(1), day(3), day(0), day(1), "expired"),
        ("3", day(1), day(1), day(3), day(0), day(0), "overran"),
        ("4", day(1), day(1), day(3), day(0), None, "gone"),
        ("5", None, None, None, day(0), day(9), "not_seen"),
        ("6", day(1), day(3), None, None, None, "listed"),
    ],
)

add_case(
    warehouse.history_stats,
    offer_history=[
        make_offer(1),
        make_offer(1),
        make_offer(None),
        make_offer(1, 50),
        make_offer("01", 50),
    ],
    expected=[(day(0), 3, 1, 1, 0, 3, 1), (day(50), 2, 2, 1, 1, 5, 2)],
)
add_case(
    warehouse.union_batches,
    offer_history=[make_offer(1, requirements_optional=["nice"])] * 2,
    curated_batches=[make_offer(1, batch_date=day(5), parser_build="b1")],
    expected=[
        (
            "1",
            None,
            None,
            *["unknown"] * 4,
            None,
            None,
            optional,
            None,
            None,
            link(1),
            *[None] * 5,
            "none",
            "unknown",
        )
        + (*[None] * 5, day(0), batch_date)
        for optional, batch_date in [(["nice"], None), (["nice"], None), (None, day(5))]
    ],
)
add_case(
    warehouse.reload_diff,
    offer_history=offers(
        f"requirements_optional {TAGS}", (["x"], None), (None, ["a", "b"]), (None, None)
    )
    + [make_offer(9, 1)],
    curated_batches=offers(f"job_title {TAGS}", (None, None), ("", ["b", "a"]))
    + [make_offer(4), make_offer(5, 1, batch_date=day())],
    expected=[
        (day(), link(2), "changed", "job_title,technologies_required"),
        (day(), link(3), "removed", None),
        (day(), link(4), "added", None),
    ],
)
add_case(
    warehouse.load_volume_alerts,
    offer_history=[
        make_offer(1, offset)
        for offset, n_rows in enumerate([2, 3, 1, 1, 0, 0, 0, 1, 1, 2, 3, 1])
        for _ in range(n_rows)
    ],
    expected=[
        (day(offset), n_rows, None, "no_baseline")
        for offset, n_rows in [(0, 2), (1, 3), (2, 1), (3, 1), (11, 1)]
    ]
    + [(day(offset), 0, None, "missing") for offset in (4, 5, 6)]
    + [
        (day(7), 1, 2.0, "ok"),
        (day(8), 1, 3.0, "low"),
        (day(9), 2, 1.0, "ok"),
        (day(10), 3, 1.0, "high"),
    ],
)
add_case(
    warehouse.open_offers_daily,
    offer_history=offers(
        "date_added valid_until",
        (day(-9), day(0)),
        (day(1), day(1)),
        (day(1), day(9)),
        (day(2), day(1)),
    )
    + [make_offer(None, 2)],
    expected=[(day(0), 1, 0, 1), (day(1), 2, 2, 1), (day(2), 1, 0, 0)],
)
add_case(
    warehouse.month_end_snapshots,
    offer_history=offers(
        f"offer_id scrap_date {TYPE} valid_until {PAY}",
        ("1", JAN_31, "qa", FEB_29, 10.0),
        ("1", MAR, None, MAR, 99.0),
        ("2", FEB, "qa", None, 50.0),
    ),
    expected=[
        (JAN_31, "qa", 1, 1, 10.0),
        (FEB_29, "qa", 2, 1, 10.0),
        (MAR_31, "qa", 1, 0, None),
        (MAR_31, None, 1, 0, None),
    ],
)
add_case(
    warehouse.offer_versions,
    offer_history=[
        make_offer(1, offset, job_title=title)
        for offset, title in enumerate([None, None, "", None])
    ]
    + [make_offer(1, 1, url=link(1, "?later"), job_title="Ignored"), make_offer(None)],
    expected=[
        ("1", 1, day(0), day(2), 2, None, None, "unknown", None, None),
        ("1", 2, day(2), day(3), 1, "", None, "unknown", None, None),
        ("1", 3, day(3), None, 1, None, None, "unknown", None, None),
    ],
)

add_case(
    normalization.classify_by_rules,
    enriched_offers=offers("job_title", ("Senior C++ (R.D)",), ("RxD c",), (None,)),
    class_rules=[
        dict(zip(schemas.CLASS_RULES.names, rule))
        for rule in [
            (1, "job_title", 2, "senior", "late"),
            (3, "job_title", 1, "C++", "tied"),
        ]
        + [(2, "job_title", 1, "r.d", "first"), (4, "no_such_field", 0, "c", "ignored")]
    ],
    expected=[
        (link(1), day(), "job_title", "first", 2),
        *((link(n), day(), "job_title", "unknown", None) for n in (2, 3)),
    ],
)
add_case(
    upkeep.unparsed_values,
    enriched_offers=[
        {"scrap_date": scrap_date, "work_mode": "", "valid_until_raw": "(do 29 lut)"}
        for scrap_date in (JAN, MAR)
    ]
    + [{"scrap_date": APR, "work_mode": "Remote"}],
    expected=[
        ("work_mode", "", 2, JAN, MAR),
        ("valid_until_raw", "(do 29 lut)", 1, MAR, MAR),
    ],
)
add_case(
    upkeep.unmapped_specializations,
    enriched_offers=offers(
        "scrap_date specialization",
        (JAN, ["Game  dev", "game dev"]),
        (FEB, ["Game dev / QA"]),
    ),
    expected=[("game dev", 2, JAN, FEB, 1)],
)
add_case(
    upkeep.wording_changes,
    enriched_offers=offers(
        "position_level salary_unit_raw",
        ("młodszy specjalista", "rocznie"),
        ("specjalista", "year"),
        ("junior", None),
    ),
    expected=[
        ("position_level", "mid", "junior", 1, day(), day()),
        ("salary_period", "unknown", "year", 1, day(), day()),
    ],
)
add_case(
    upkeep.suggest_tech_aliases,
    offer_history=offers(
        TAGS, (["Go 1.22", "JS", "Node.js"],), (["Node.js", "nodejs"],)
    ),
    tech_aliases=ALIASES,
    expected=[
        ("go 1.22", "Go", 1, False),
        ("node.js", "Node.js", 2, True),
        ("nodejs", "Node.js", 1, True),
    ],
)


@pytest.fixture(scope="module")
def running(spark, tmp_path_factory):
    """Submit all case queries to a thread pool up front and yield their futures in ``CASES`` order."""
    data_dirs = [
        odd_tables.write(tmp_path_factory.mktemp("case"), tables)
        for _, tables, _ in CASES
    ]
    with ThreadPoolExecutor(4) as pool:
        yield [
            pool.submit(
                lambda query, data_dir: query(spark.newSession(), data_dir).toArrow(),
                query,
                data_dir,
            )
            for (query, _, _), data_dir in zip(CASES, data_dirs)
        ]


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[query.__name__ for query, _, _ in CASES]
)
def test_query_returns_expected_rows(running, number):
    actual, (_, _, expected) = running[number].result(), CASES[number]
    assert_same_rows(
        actual, [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    )

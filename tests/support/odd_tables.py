"""Small edge-case tables that satisfy only the key constraints.

All data, including the deliberately corrupted text and markup, is synthetic.
"""

from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from offerlake import schemas
from offerlake.sources.tables import TABLE_SCHEMAS
from tests.support.rows import BASE_URL, day, link, write_parquet

# Simulate schema drift: compared with the history, pending batches have one missing and one extra column.
_DRIFTED_COLUMN_TYPES = {
    field.name: field.dataType
    for field in schemas.CURATED_BATCHES
    if field.name != "requirements_optional"
}
SCHEMAS = {
    **TABLE_SCHEMAS,
    "curated_batches": schemas.schema(
        parser_build=schemas.STRING, **_DRIFTED_COLUMN_TYPES
    ),
}

HOT_ID = "7"
IDS = ["007", "18446744073709551617", *map(str, range(10, 160))]
COMPANIES = [
    None,
    "",
    " ",
    "Acme",
    "ACME SA",
    "acme s.a.",
    "Acme sa sa",
    "\xa0Żuk GmbH\t",
    "Żuk",
    "sa",
    "😀",
    "￮",
]
TITLES = [
    None,
    "",
    "???",
    "Senior Java Developer",
    "Programista Java",
    "Tester",
    "Młodszy Analityk danych – SQL",
]
TAGS = [
    None,
    "",
    " ",
    "Java",
    "java",
    " Java ",
    "JS",
    "C++",
    "C#",
    ".NET",
    "SQL",
    "Go",
    "Żet",
    "😀",
    "￮",
    "a=b",
]
BULLETS = [
    None,
    "",
    "Java i SQL",
    " java I sql ",
    "JavaScript, C++/C#",
    "ASP.NET or .net",
    "żjava",
    "go go",
    "a & b",
]
SALARIES = [
    None,
    None,
    0.0,
    -7.5,
    1999.99,
    2000.0,
    9999.5,
    10000.0,
    10000.0,
    14250.25,
    200000.0,
    200000.5,
    3e15,
]
ENRICHED_TEXTS = {
    "company_name": [
        None,
        "",
        " O firmie",
        "Acme O firmie",
        "Acme o firmie",
        " A About the company B\xa0",
    ],
    "salary_raw": [
        *(
            None,
            "",
            "-",
            "do uzgodnienia",
            "12\xa0000–18 000 ZŁ",
            "120,50–150,50 zł",
            "10 000–",
            "–15 000",
        ),
        *("9-9-1", "1.2.3", "１２ 000", "20 000—10 000", "5z ł0", "9 000 - 8 000"),
    ],
    "salary_unit_raw": [
        None,
        "",
        "brutto / MIES.",
        "netto / godz.",
        "gross / year",
        "rocznie",
        "three months",
    ],
    "valid_until_raw": [
        *(
            None,
            "",
            "(do 15 LIS)",
            "(to 5 Jan)",
            "(do 29 lut)",
            "(do 0 sty)",
            "(do\xa02 paź)",
            "(\vdo2paz\n)",
        ),
        *("(do 5 listopada) (do 5 lis)", "(do 123 lis) (to 1 may)", "do 15 lis"),
    ],
    "date_added_raw": [
        *(
            None,
            "",
            "Opublikowana: 23 PAŹDZIERNIKA 2025",
            "9:15, 23 maja 2025",
            "31 lutego 2025",
            "1 maja 0999",
        ),
        *("1\tmaja 1000", "5 October 2025", "2025-10-23", "23 maja", "1 maja 123456"),
    ],
    "location": [
        *(
            None,
            "",
            ",",
            "123",
            "Siedziba firmy: Łódź",
            "Prosta 1, ŁÓDŹ",
            "Zielona \t Góra, lubuskie",
            "Nowy Sącz",
        ),
        *(
            "Piaseczno (Masovian)",
            "Toruń (kujawsko-pomorskie)",
            "Szczecinek",
            "a, Midwest",
            "a, Italia",
            "Gdynia,",
        ),
        *("Berlin, Kraków (Lesser  Poland)\n", "a,\xa0b", "Wieś, śląskiego"),
    ],
    "contract_type": [
        None,
        "",
        "kontrakt B2B, UMOWA O PRACĘ",
        "umowa  o pracę",
        "staż",
        "50% (temporary)",
    ],
    "work_schedule": [
        None,
        "część etatu, Pełny etat",
        "parttime",
        "dodatkowa",
        "full_time",
    ],
    "position_level": [
        None,
        "młodszy specjalista (Junior)",
        "Team Leader",
        "tech lead",
        "international",
        "?",
    ],
    "work_mode": [None, "praca hybrydowa, praca ZDALNA", "full office work", "mobilna"],
}
LABELS = [
    None,
    "",
    "Backend developer",
    "[UX/UI]",
    "Game dev & AI",
    " Big\t data ",
    "SAP&ERP",
    "\xa0qa",
    "Full-Stack",
]
ALIASES = {
    "java": "Java",
    "js": "JavaScript",
    "javascript": "JavaScript",
    "c++": "C++",
    "c": "C",
    "c#": "C#",
}
ALIASES |= {
    ".net": ".NET",
    "asp.net": "ASP.NET",
    "go": "js",
    "go go": "js",
    "&": "And",
    "": "Nothing",
    "żet": "Żet",
}
RULES = [
    ("position_level", 2, "LEAD", "leader"),
    ("position_level", 2, "team", "team"),
    ("position_level", 1, "(junior)", "entry"),
    ("contract_type", 1, "% (", "share"),
    ("contract_type", 9, "", "any"),
    ("job_title", 1, "java ", "jvm"),
    ("job_title", 1, ".", "dotted"),
    ("url", 1, "?s=", "tracked"),
    ("specialization", 1, "a", "not a text column"),
    ("JOB_TITLE", 1, "a", "not a column"),
]

# HTML fragments injected at random into otherwise well-formed pages.
HTML_NOISE = [
    *(
        "</div>",
        "</li>",
        "</p>",
        "</b>",
        "</section>",
        "<b>",
        "<li>",
        "<p>",
        "<div>",
        "<span>",
        "<br>",
        "<div/>",
    ),
    *(
        "<!-- <li>no</li> -->",
        "<!-- -->",
        "<script>'<li>no</li>'</script>",
        "<STYLE>li>p{}</STYLE>",
        "<img src=a/b>",
    ),
    *("R&amp;D", " &nbsp; ", "1 < 2", "&#380;&#x142;", " ", "\n", "x, y"),
]


def _random_offer_id(random: Random) -> str:
    return HOT_ID if random.random() < 1 / 3 else random.choice(IDS)


def _random_url(random: Random, offer_id: str | None) -> str:
    query = random.choice(["", "", "", "?s=1", "?s=2,oferta,3"])
    return (
        f"{BASE_URL}/promo,OFERTA,{random.randrange(9)}"
        if offer_id is None
        else link(offer_id, query)
    )


def _random_list(random: Random, choices: list, max_length: int = 5) -> list | None:
    return (
        None
        if random.random() < 0.15
        else random.choices(choices, k=random.randint(0, max_length))
    )


def _with_duplicates(random: Random, rows: list[dict], *key_columns: str) -> list[dict]:
    """Deduplicate by key, add 10% exact duplicates plus many copies of one row, and randomize the order."""
    unique_rows = list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )
    all_rows = (
        unique_rows
        + random.choices(unique_rows, k=len(unique_rows) // 10)
        + unique_rows[:1] * 30
    )
    return random.sample(all_rows, len(all_rows))


def make_malformed_page(random: Random, fragments: list[str]) -> str:
    """Build a page from ``fragments``, randomly dropping some, injecting noise and occasionally truncating it."""
    noise_rate = random.choice([0, 0.03, 0.2])
    sampled = (fragment for fragment in fragments if random.random() >= noise_rate / 2)
    noisy = [
        fragment + (random.choice(HTML_NOISE) if random.random() < noise_rate else "")
        for fragment in sampled
    ]
    return "".join(
        noisy[: random.randint(0, len(noisy))] if random.random() < 0.1 else noisy
    )


def _random_element(
    random: Random,
    tag: str,
    test_id: str | None,
    *content: str,
    anchor: str | None = None,
) -> list[str]:
    template = random.choice(
        [' {}="{}"', ' {}="{}"', " {}='{}'", " {}={}", '\n{} = "{}" title="a>b"']
    )
    apply_case = random.choice([str.lower, str.lower, str.upper])
    attributes = {"data-test": test_id, "data-scroll-id": anchor}
    attributes_html = "".join(
        template.format(apply_case(key), value)
        for key, value in attributes.items()
        if value
    )
    return [f"<{apply_case(tag)}{attributes_html}>", *content, f"</{tag}>"]


def offer_page(random: Random) -> str:
    def make_element(tag, test_id=None, *content, anchor=None):
        return _random_element(random, tag, test_id, *content, anchor=anchor)

    def sample_text(field):
        return random.choice(ENRICHED_TEXTS[field]) or ""

    def make_elements(tag, test_id, choices):
        return [
            fragment
            for text in _random_list(random, choices) or ()
            for fragment in make_element(tag, test_id, text or "")
        ]

    def make_bullet_list():
        return make_element(
            "ul",
            random.choice(["aggregate-bullet-model"] * 3 + [None]),
            *make_elements("li", None, BULLETS),
        )

    salary_unit = make_element("span", None, sample_text("salary_unit_raw"))
    categories = make_element(
        "div",
        None,
        "Specjalizacje: ",
        ",".join(filter(None, _random_list(random, LABELS) or ())),
    )
    optional_section = make_element(
        "div",
        "offer-sub-section",
        *make_bullet_list(),
        anchor="requirements-optional-1",
    )
    work_mode = random.choice(["hybrid", "many", "home-office", "full-office"])
    sections = [
        make_element("h1", None, random.choice(TITLES) or " ", anchor="job-title"),
        make_element("h1", "text-positionName", "Data ", "<b>", "Engineer", "</b>"),
        make_element("h2", "text-employerName", sample_text("company_name")),
        make_element("div", "text-earningAmount", sample_text("salary_raw")),
        make_element(
            "div",
            None,
            *random.choice([salary_unit, make_element("p", None, *salary_unit)]),
            anchor="contract-types-salary",
        ),
        make_element(
            "div",
            "section-duration-info",
            *make_elements("p", None, ENRICHED_TEXTS["valid_until_raw"]),
        ),
        make_element("li", "sections-benefit-workplaces", sample_text("location")),
        make_element("li", "sections-benefit-contracts", sample_text("contract_type")),
        make_element(
            "li", "sections-benefit-work-schedule", sample_text("work_schedule")
        ),
        make_element(
            "li", "sections-benefit-employment-type-name", sample_text("position_level")
        ),
        make_element(
            "li", f"sections-benefit-work-modes-{work_mode}", sample_text("work_mode")
        ),
        make_element(
            "li",
            "it-specializations",
            *random.choice([[], make_element("div", None, "★")]),
            *categories,
        ),
        make_element("section", "section-responsibilities", *make_bullet_list()),
        make_element(
            "section",
            "section-requirements",
            *make_bullet_list(),
            *random.choice([[], optional_section]),
        ),
        optional_section,
        make_elements("span", "item-technologies-expected", TAGS),
        make_elements("span", "item-technologies-optional", TAGS),
    ]
    return make_malformed_page(
        random,
        [
            fragment
            for section in random.choices(sections, k=20)
            for fragment in section
        ],
    )


def result_page(random: Random) -> str:
    fragments = []
    for _ in range(random.choice([0, 3, 4, 5, 6, 7, 8, 9])):
        url = _random_url(
            random, random.choice([None, *(_random_offer_id(random) for _ in range(9))])
        )
        path = url.removeprefix(BASE_URL)
        href = random.choice(
            [url, url, path, path[1:], f"/a/..{path}", url.removeprefix("https:"), ""]
        )
        title = random.choice(["Dev", " ", "", "A &amp; B"])
        tooltip = random.choice(["", ' title="Tip &lt;"'])
        card_fragments = [
            *(f'<a data-test="link-offer" href="{href}"{tooltip}>', title, "</a>"),
            *_random_element(
                random, "h3", "text-company-name", random.choice(COMPANIES) or ""
            ),
            *_random_element(
                random,
                "p",
                "text-added",
                random.choice(ENRICHED_TEXTS["date_added_raw"]) or "",
            ),
        ]
        fragments += _random_element(
            random,
            "div",
            random.choice(["default-offer", "recommended-offer"]),
            *card_fragments,
        )
    return make_malformed_page(random, fragments)


def article_page(random: Random) -> str:
    menu = [
        "<nav>",
        "<ul>",
        "<li>",
        "Home",
        "</li>",
        "<li>",
        " ",
        "</li>",
        "<li>",
        "Home",
        "</li>",
        "</ul>",
        "</nav>",
    ]
    article = ["<article>", "<h1>", random.choice(["", "News"]), "</h1>", "</article>"]
    return random.choice(["", "<title>Site</title>"]) + make_malformed_page(
        random, menu + article + menu
    )


def _random_response(random: Random, page_factory) -> str | None:
    return (
        random.choice([None, None, "", '{"error": 429}'])
        if random.random() < 0.2
        else page_factory(random)
    )


def _random_listing_pages(random: Random) -> list[dict]:
    return [
        {
            "fetch_id": fetch_id,
            "search_id": random.choice([1, 1, 2, 3, 2**40]),
            "scrap_date": day(random.choice([0, 1, 2, 45, 46, 47])),
            "page_no": random.choice([0, 1, 1, 2, 3, 4, 5, 1000, 1001]),
            "fetched_at": datetime.combine(day(), time(7)),
            "html": _random_response(random, result_page),
        }
        for fetch_id in range(-5, 260)
    ]


def _random_detail_pages(random: Random) -> list[dict]:
    time_offsets = [
        timedelta(minutes=minutes) for minutes in (0, 14, 15, 59, 60, 24 * 60 - 0.001)
    ]
    return [
        {
            "fetch_id": fetch_id,
            "url": _random_url(random, _random_offer_id(random)),
            "fetched_at": datetime.combine(day(random.choice([-3, -1, 0, 5])), time())
            + random.choice(time_offsets),
            "html": _random_response(random, offer_page),
        }
        for fetch_id in random.sample(range(-5, 400), 405)
    ]


def _random_raw_listings(random: Random) -> list[dict]:
    def make_listing(offer_id: str | None, offset: int) -> dict:
        return {
            "title_raw": random.choice(TITLES) or " ",
            "company_raw": (
                random.choice(COMPANIES)
                if random.random() < 0.05
                else f"Firm {offer_id}"
            ),
            "date_added_raw": random.choice(ENRICHED_TEXTS["date_added_raw"]),
            "url": _random_url(random, offer_id),
            "page_no": random.choice([0, 1, 2, 10, 1001]),
            "card_pos": random.randrange(12),
            "search_id": random.choice([-1, 2, 2**40]),
            "scrap_date": day(offset),
        }

    day_offsets = [-140, -95, -94, -93, -49, -48, -47, -3, -2, -1, 0]
    rows = [
        make_listing(_random_offer_id(random), random.choice(day_offsets))
        for _ in range(900)
    ]
    promo_rows = [make_listing(None, offset) for offset in (-20, -20, -1)]
    return _with_duplicates(
        random, rows + promo_rows, "scrap_date", "search_id", "page_no", "card_pos"
    )


def _random_list_columns(random: Random) -> dict:
    return {
        "responsibilities_list": _random_list(random, BULLETS[:4], 2),
        "requirements_mandatory": _random_list(random, BULLETS),
        "requirements_optional": _random_list(random, BULLETS),
        "technologies_required": _random_list(random, TAGS, 9),
        "technologies_optional": _random_list(random, TAGS),
    }


def _random_enriched_offer(random: Random) -> dict:
    return {
        **{name: random.choice(texts) for name, texts in ENRICHED_TEXTS.items()},
        **_random_list_columns(random),
        "job_title": random.choice(TITLES),
        "specialization": _random_list(random, LABELS, 3),
        "url": _random_url(
            random, None if random.random() < 0.05 else _random_offer_id(random)
        ),
        "offer_id": random.choice([None, "wrong"]),
        "scrap_date": random.choice(
            [date(2023, 12, 31), date(2024, 2, 29), date(2025, 1, 1), day(-1), day()]
        ),
    }


def _random_curated_offer(random: Random, day_offsets: list[int]) -> dict:
    offer_id = (
        random.choice([None, ""])
        if random.random() < 0.05
        else _random_offer_id(random)
    )
    load_date = day(random.choice(day_offsets))
    dates = [
        None,
        date(1000, 5, 1),
        date(9999, 12, 31),
        date(2025, 1, 1),
        date(2025, 8, 31),
        load_date,
        day(-60),
        day(9),
    ]
    return {
        **_random_list_columns(random),
        **{
            name: random.choice(SALARIES)
            for name in ("salary_min", "salary_max", "salary_equiv_monthly")
        },
        "offer_id": offer_id,
        "url": _random_url(random, offer_id),
        "job_title": random.choice(TITLES),
        "company_name": random.choice(
            COMPANIES[:4] if random.random() < 0.7 else COMPANIES
        ),
        "contract_type": random.choice(["b2b", "employment", ""]),
        "work_schedule": random.choice(["full_time", "unknown"]),
        "position_level": random.choice(["mid", "senior", "unknown"]),
        "work_mode": random.choice(["remote", "Remote", "hybrid"]),
        "valid_until": random.choice(dates),
        "date_added": random.choice(dates),
        "salary_type": "range",
        "salary_period": random.choice(["month", "month", "hour", "year", "unknown"]),
        "location_city": random.choice([None, "", "Warszawa", "Warszawa", " "]),
        "location_region": random.choice([None, "", "mazowieckie", "Mazowieckie"]),
        "specialization_general": random.choice([None, "", "backend", "data"]),
        "scrap_date": load_date,
    }


def _random_curated_batches(random: Random, history: list[dict]) -> list[dict]:
    reprocessed_rows = [
        row
        for row in history
        if row["scrap_date"] in (day(-46), day(-2)) and random.random() < 0.8
    ]
    overrides = [
        {},
        {},
        {"location_city": None},
        {"technologies_required": [None], "job_title": ""},
    ]
    rows = [row | random.choice(overrides) for row in reprocessed_rows] + [
        _random_curated_offer(random, [-300, -2, 3]) for _ in range(60)
    ]
    batch_rows = [
        row | {"batch_date": row["scrap_date"], "parser_build": "b1"} for row in rows
    ]
    wrong_partition_rows = [
        _random_curated_offer(random, [-1]) | {"batch_date": day(offset)}
        for offset in (-400, -45, -2)
    ]
    return _with_duplicates(
        random, batch_rows + wrong_partition_rows, "batch_date", "url"
    )


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    random = Random(seed)
    load_offsets = [-295, -186, -185, -139, -94, -53, -47, -46, -45, -2, -1, 0, 46]
    history = _with_duplicates(
        random,
        [_random_curated_offer(random, load_offsets) for _ in range(330)],
        "scrap_date",
        "url",
    )
    rule_columns = ("field_name", "rule_rank", "term", "class_name")
    return {
        "listing_pages": _random_listing_pages(random),
        "detail_pages": _random_detail_pages(random),
        "raw_listings": _random_raw_listings(random),
        "enriched_offers": _with_duplicates(
            random,
            [_random_enriched_offer(random) for _ in range(500)],
            "scrap_date",
            "url",
        ),
        "offer_history": history,
        "curated_batches": _random_curated_batches(random, history),
        "class_rules": [
            {"rule_id": -n, **dict(zip(rule_columns, rule))}
            for n, rule in enumerate(RULES)
        ],
        "tech_aliases": [
            {"spelling": spelling, "technology": name}
            for spelling, name in ALIASES.items()
        ],
        "pages": [
            {"page_id": page_id, "html": _random_response(random, article_page)}
            for page_id in range(80)
        ],
        "title_labels": [
            {
                "label_id": n,
                "job_title": title,
                "role": random.choice([None, "", "tester"]),
            }
            for n, title in enumerate(TITLES * 2)
        ],
    }


def write(data_dir: Path, tables: dict) -> str:
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)

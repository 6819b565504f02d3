"""Example-based and property-based tests for the normalization functions."""

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from offerlake import schemas
from offerlake.functions.classes import specialization_tokens
from offerlake.functions.location import clean_location
from offerlake.functions.salary import clean_salary_text
from offerlake.operators.curation import DEFAULT_VOCABULARY, curate
from offerlake.session import session_settings
from offerlake.sources.tables import read_table
from tests.support.compare import assert_same_rows, to_records
from tests.support.rows import RUN_DATE, create_df

SALARY_COLUMNS = (
    "salary_min salary_max salary_avg salary_type salary_period salary_equiv_monthly"
)


def as_tuple(value):
    return value if isinstance(value, tuple) else (value,)


@pytest.fixture
def check(spark):
    """Return a helper that curates ``(raw, expected)`` examples and asserts that the output columns match."""

    def assert_curated(
        input_cols: str,
        output_cols: str,
        examples: list[tuple],
        run_date=RUN_DATE,
        vocabulary=DEFAULT_VOCABULARY,
    ):
        df = create_df(
            spark,
            (dict(zip(input_cols.split(), as_tuple(raw))) for raw, _ in examples),
            schemas.ENRICHED,
        )
        actual = curate(df, run_date, vocabulary).select(*output_cols.split()).collect()
        assert [
            (raw, tuple(row)) for (raw, _), row in zip(examples, actual, strict=True)
        ] == [(raw, as_tuple(expected)) for raw, expected in examples]

    return assert_curated


def test_offer_id_is_first_digit_sequence_after_marker(check):
    examples = [
        ("/praca/dev,oferta,1004?s=1", "1004"),
        ("/a,oferta,007,oferta,8", "007"),
        ("/a,oferta,x,oferta,99999999999999999999", "99999999999999999999"),
        ("/a,OFERTA,7", None),
        ("/a,oferta,１２", None),
        ("/promo/7", None),
    ]
    check("url", "offer_id", examples)


def test_strips_link_text_from_company_name(check):
    examples = [
        ("Acme O firmie", "Acme"),
        (" Acme About the company Ltd ", "Acme Ltd"),
        ("Acme o firmie", "Acme o firmie"),
        (" O firmie", ""),
        ("Acme\xa0", "Acme\xa0"),
        (None, None),
    ]
    check("company_name", "company_name", examples)


def test_infers_expiry_year_from_run_date(check):
    examples = [
        ("ważna jeszcze 23 dni (do 15 lis)", date(2025, 11, 15)),
        ("valid for 2 months (to 5 Jan)", date(2026, 1, 5)),
        ("(do 2 paź)", date(2025, 10, 2)),
        ("(do 31 lut)", None),
        ("(do 5 listopada) (do 5 lis)", None),
        ("do 15 lis", None),
        (None, None),
    ]
    check("valid_until_raw", "valid_until", examples)
    check(
        "valid_until_raw",
        "valid_until",
        [("(do 29 lut)", date(2024, 2, 29))],
        run_date=date(2023, 12, 31),
    )


def test_posted_date_requires_polish_month_name(check):
    examples = [
        ("Opublikowana: 23 października 2025", date(2025, 10, 23)),
        ("1 PAZDZIERNIKA 2025", date(2025, 10, 1)),
        ("9:15, 23 maja 2025", date(2025, 5, 9)),
        ("5 October 2025", None),
        ("23 października", None),
        ("1 maja 0999", None),
        ("2025-10-23", None),
        (None, None),
    ]
    check("date_added_raw", "date_added", examples)


def test_parses_salary(check):
    examples = [
        (
            ("12 000–18 000 zł", "brutto / mies."),
            (12000, 18000, 15000, "range", "month", 15000),
        ),
        (
            ("12\xa0000–18 000 ZŁ", "MIES."),
            (12000, 18000, 15000, "range", "month", 15000),
        ),
        (
            ("120,50–150,50 zł", "netto (+ VAT) / godz."),
            (120.5, 150.5, 135.5, "range", "hour", 21680),
        ),
        (
            ("240 000 zł", "gross / year"),
            (240000, 240000, 240000, "single", "year", 20000),
        ),
        (
            ("9 000-9 000 zł", "gross / mth."),
            (9000, 9000, 9000, "single", "month", 9000),
        ),
        (("9 000-7 000", "mies."), (9000, 7000, 8000, "range", "month", 8000)),
        (("10,000–15,000", "month"), (10, 15, 12.5, "range", "month", 12.5)),
        (
            ("od 8 000 do 12 000 zł", None),
            (8000, 8000, 8000, "single", "unknown", 8000),
        ),
        (("10 000–", "mies."), (10000, None, None, "range", "month", None)),
        (("–15 000", "mies."), (None, 15000, None, "none", "month", None)),
        (("1 200 zł", "netto / dzień"), (1200, 1200, 1200, "single", "unknown", 1200)),
        (("do uzgodnienia", None), (None, None, None, "none", "unknown", None)),
        ((None, None), (None, None, None, "none", "unknown", None)),
    ]
    check("salary_raw salary_unit_raw", SALARY_COLUMNS, examples)


def test_work_terms_use_first_matching_category(check):
    schedules = [
        ("część etatu, Pełny etat", "full_time"),
        ("part time", "part_time"),
        ("dodatkowa / tymczasowa", "temporary"),
        (None, "unknown"),
    ]
    contracts = [
        ("kontrakt B2B, umowa o pracę", "employment"),
        ("umowa o pracę tymczasową", "employment"),
        ("kontrakt B2B", "b2b"),
        ("umowa zlecenie", "mandate"),
        ("umowa o dzieło", "contract_work"),
        ("umowa o staż / praktyki", "internship"),
        ("umowa na zastępstwo", "replacement"),
        ("temporary staffing agreement", "temporary"),
    ]
    modes = [
        ("praca hybrydowa, praca zdalna", "remote"),
        ("home office work", "remote"),
        ("hybrid work", "hybrid"),
        ("praca stacjonarna", "office"),
        ("praca mobilna", "unknown"),
    ]
    check("work_schedule", "work_schedule", schedules)
    check("contract_type", "contract_type", contracts)
    check("work_mode", "work_mode", modes)


def test_classifies_seniority(check):
    examples = [
        ("dyrektor", ("director", 7)),
        ("team leader", ("manager", 6)),
        ("tech lead", ("expert", 5)),
        ("starszy specjalista (Senior)", ("senior", 4)),
        ("młodszy specjalista (Junior)", ("mid", 3)),
        ("asystent", ("junior", 2)),
        ("praktykant / stażysta", ("intern", 1)),
        (None, ("unknown", None)),
    ]
    check("position_level", "position_level position_rank", examples)


def test_specialization_uses_first_recognized_term(check):
    examples = [
        (["DevOps", "Backend"], "devops"),
        ([None, "Game dev", "AI/ML"], "data"),
        (["Business  Analytics & BI"], "business_analysis"),
        (["SAP&ERP"], "sap_erp"),
        (["[UX/UI]"], "ux_ui"),
        (["Backend developer"], None),
        ([], None),
        (None, None),
    ]
    check("specialization", "specialization_general", examples)


def test_extracts_city_and_region(check):
    examples = [
        ("Prosta 1, Wola, Warszawa (mazowieckie)", ("Warszawa", "mazowieckie")),
        ("Company location: Kraków (Lesser Poland)", ("Kraków", "małopolskie")),
        ("Zielona  Góra, lubuskie", ("Zielona Góra", "lubuskie")),
        ("Piotrkowska 1, Łódź", ("Łódź", "łódzkie")),
        ("Berlin, Warszawa", ("Berlin", "warszawa")),
        ("Toruń (kujawsko-pomorskie)", ("Toruń", None)),
        ("Szczecinek (zachodniopomorskie)", ("Szczecin", "zachodniopomorskie")),
        ("Piaseczno (mazowieckie)", (None, "mazowieckie")),
        ("Piaseczno (Masovian)", ("Masovian", "mazowieckie")),
        ("Nowy Sącz", ("Nowy", None)),
        ("123", (None, None)),
        (None, (None, None)),
    ]
    check("location", "location_city location_region", examples)


def test_cleaning_functions_work_standalone(spark):
    cleaned_df = spark.range(1).select(
        clean_salary_text(lit("1\xa0200,5 – 2 000 ZŁ")),
        clean_location(lit(" Siedziba firmy:\tŁódź \n (Lodz) ")),
        specialization_tokens(lit(["[AI/ML]", "Big  Data & BI"])),
    )
    assert tuple(cleaned_df.first()) == (
        "1200.5-2000",
        "łódź ,lodz",
        ["ai", "ml", "big data", "bi"],
    )


def test_custom_vocabulary_overrides_defaults(check):
    vocabulary = replace(
        DEFAULT_VOCABULARY,
        position_levels={"junior": ["MŁODSZY"], "mid": []},
        cities=["Nowy Sącz"],
        region_names={},
        hours_per_month=100,
    )
    example = ("młodszy specjalista", "Nowy Sącz (Masovian)", "50", "hour"), (
        "junior",
        "Nowy Sącz",
        "masovian",
        5000,
    )
    input_cols = "position_level location salary_raw salary_unit_raw"
    check(
        input_cols,
        "position_level location_city location_region salary_equiv_monthly",
        [example],
        vocabulary=vocabulary,
    )


def test_result_does_not_depend_on_ansi_mode(spark, odd_dir):
    enriched_df = read_table(spark, odd_dir, "enriched_offers")
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        non_ansi_records = to_records(curate(enriched_df))
    assert_same_rows(curate(enriched_df), non_ansi_records)


FRAGMENTS = (
    st.sampled_from(
        ["(do ", " lut)", " maja ", "0", "31", "9" * 400, "-", ",", "(", "/"]
    )
    | st.text()
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=30))
def test_arbitrary_text_yields_one_row_with_curated_schema(spark, texts):
    string_cols = [
        field.name for field in schemas.ENRICHED if field.dataType == schemas.STRING
    ]
    rows = [
        dict.fromkeys(string_cols, text) | {"specialization": [text]} for text in texts
    ]
    curated_df = curate(create_df(spark, rows, schemas.ENRICHED), RUN_DATE)
    assert curated_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.CURATED
    ]
    assert [row.url for row in curated_df.collect()] == texts

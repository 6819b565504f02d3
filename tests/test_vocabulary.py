"""Tests for every default vocabulary term. Terms are deliberately duplicated here to catch typos in either copy."""

from datetime import date

from offerlake import schemas
from offerlake.operators.curation import curate
from tests.support.compare import to_records
from tests.support.rows import create_df, make_offer

TERMS = {
    "contract_type": """
        umowa o pracę, contract of employment > employment
        b2b > b2b
        umowa zlecenie, contract of mandate > mandate
        umowa o dzieło, contract for specific work > contract_work
        staż, internship, apprenticeship > internship
        zastępstwo, replacement > replacement
        temporary, staffing, leasing > temporary""",
    "work_schedule": """
        pełny etat, full-time, full time, fulltime > full_time
        część etatu, part-time, part time, parttime > part_time
        dodatkowa, tymczasowa, temporary, additional > temporary""",
    "work_mode": """
        praca zdalna, home office, remote > remote
        praca hybrydowa, hybrid > hybrid
        praca stacjonarna, full office, office work > office""",
    "position_level": """
        dyrektor, director > director
        kierownik, koordynator, menedżer, manager, supervisor, team leader, head of > manager
        ekspert, expert, principal, lead > expert
        starszy, senior > senior
        specjalista, specialist, mid, regular > mid
        młodszy, junior, asystent, assistant > junior
        praktykant, stażysta, trainee, intern > intern""",
    "specialization_general": """
        backend > backend
        frontend > frontend
        full-stack, fullstack > fullstack
        mobile > mobile
        devops > devops
        security > security
        embedded > embedded
        qa, testing, test > qa
        architecture, architect > architecture
        ai, ml, big data, data science, data analytics, bi, analytics > data
        system analytics, business analytics > business_analysis
        project management, product management, agile, scrum > project_management
        sap, erp > sap_erp
        helpdesk, it admin, support > helpdesk_admin
        ux, ui, design > ux_ui""",
    "location_region": """
        masovian > mazowieckie
        lesser poland > małopolskie
        lower silesia > dolnośląskie
        pomeranian > pomorskie
        greater poland > wielkopolskie
        silesian > śląskie
        subcarpathian > podkarpackie
        lodz, łódź > łódzkie""",
}
CITIES = """Warszawa, Kraków, Wrocław, Gdańsk, Poznań, Łódź, Szczecin, Lublin, Katowice, Bydgoszcz, Gdynia, Rzeszów,
    Białystok, Toruń, Kielce, Olsztyn, Opole, Zielona Góra, Gorzów Wielkopolski, Frankfurt, Berlin, Vienna"""
MONTHS = "stycznia lutego marca kwietnia maja czerwca lipca sierpnia września października listopada grudnia"
SHORT_MONTHS = (
    "sty lut mar kwi maj cze lip sie wrz paź lis gru",
    "jan feb mar apr may jun jul aug sep oct nov dec",
)


def examples():
    """Yield a (raw fields, curated column, expected value) tuple for each vocabulary term."""
    for column, lines in TERMS.items():
        for terms, expected in (
            line.strip().split(" > ") for line in lines.strip().splitlines()
        ):
            for term in terms.split(", "):
                inputs_by_column = {
                    "specialization_general": {"specialization": [term]},
                    "location_region": {"location": f"a, {term}"},
                }
                yield inputs_by_column.get(
                    column, {column: term.upper()}
                ), column, expected
    for city in map(str.strip, CITIES.split(",")):
        yield {"location": f"{city.upper()}, centrum"}, "location_city", city
    for month, name in enumerate(MONTHS.split(), start=1):
        yield {"date_added_raw": f"5 {name} 2025"}, "date_added", date(2025, month, 5)
    for names in SHORT_MONTHS:
        for month, name in enumerate(names.split(), start=1):
            raw = {"valid_until_raw": f"(do 5 {name})", "scrap_date": date(2025, 1, 1)}
            yield raw, "valid_until", date(2025, month, 5)


def test_every_term_maps_to_expected_value(spark):
    rows = [
        make_offer(offer_id, **raw) for offer_id, (raw, _, _) in enumerate(examples())
    ]
    curated_by_id = {
        int(row["offer_id"]): row
        for row in to_records(curate(create_df(spark, rows, schemas.ENRICHED)))
    }
    for offer_id, (raw, column, expected) in enumerate(examples()):
        assert curated_by_id[offer_id][column] == expected, raw

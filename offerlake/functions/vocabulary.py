"""The job board's Polish and English vocabulary, used as the defaults for the normalizers."""

from collections.abc import Mapping, Sequence

# Maps each category to the terms that match it. If several categories match, the first takes precedence.
Rules = Mapping[str, Sequence[str]]

UNKNOWN = "unknown"

# Lowercase English and Polish letters, for use inside a regex character class.
LETTERS = "a-ząćęłńóśźż"

# Captures the ID in an offer URL.
OFFER_ID_PATTERN = r",oferta,(\d+)"

# Labels of the profile link that follows a company name.
COMPANY_LINK_LABELS = (" O firmie", " About the company")

# Month abbreviations in expiry dates.
SHORT_MONTHS = {
    1: ("sty", "jan"),
    2: ("lut", "feb"),
    3: ("mar",),
    4: ("kwi", "apr"),
    5: ("maj", "may"),
    6: ("cze", "jun"),
    7: ("lip", "jul"),
    8: ("sie", "aug"),
    9: ("wrz", "sep"),
    10: ("paź", "paz", "oct"),
    11: ("lis", "nov"),
    12: ("gru", "dec"),
}

# Month names in posting dates (Polish genitive).
LONG_MONTHS = {
    1: ("stycznia",),
    2: ("lutego",),
    3: ("marca",),
    4: ("kwietnia",),
    5: ("maja",),
    6: ("czerwca",),
    7: ("lipca",),
    8: ("sierpnia",),
    9: ("września",),
    10: ("października", "pazdziernika"),
    11: ("listopada",),
    12: ("grudnia",),
}

# Working hours in a month, for converting hourly rates.
HOURS_PER_MONTH = 160

# Monthly salaries outside these bounds are treated as typos or unit errors.
PLAUSIBLE_SALARY = (2_000.0, 200_000.0)

# Pay periods, matched against the salary unit text.
SALARY_PERIODS: Rules = {
    "hour": ("godz", "hr", "hour"),
    "month": ("mth", "mies", "month"),
    "year": ("year", "rok"),
}

# Work schedules.
WORK_SCHEDULES: Rules = {
    "full_time": ("pełny etat", "full-time", "full time", "fulltime"),
    "part_time": ("część etatu", "part-time", "part time", "parttime"),
    "temporary": ("dodatkowa", "tymczasowa", "temporary", "additional"),
}

# Contract types.
CONTRACT_TYPES: Rules = {
    "employment": ("umowa o pracę", "contract of employment"),
    "b2b": ("b2b",),
    "mandate": ("umowa zlecenie", "contract of mandate"),
    "contract_work": ("umowa o dzieło", "contract for specific work"),
    "internship": ("staż", "internship", "apprenticeship"),
    "replacement": ("zastępstwo", "replacement"),
    "temporary": ("temporary", "staffing", "leasing"),
}

# Seniority levels, from highest to lowest.
POSITION_LEVELS: Rules = {
    "director": ("dyrektor", "director"),
    "manager": (
        "kierownik",
        "koordynator",
        "menedżer",
        "manager",
        "supervisor",
        "team lead",
        "head of",
    ),
    "expert": ("ekspert", "expert", "principal", "lead"),
    "senior": ("starszy", "senior"),
    "mid": ("specjalista", "specialist", "mid", "regular"),
    "junior": ("młodszy", "junior", "asystent", "assistant"),
    "intern": ("praktykant", "stażysta", "trainee", "intern"),
}

# Numeric rank of each seniority level.
POSITION_RANKS = {
    "intern": 1,
    "junior": 2,
    "mid": 3,
    "senior": 4,
    "expert": 5,
    "manager": 6,
    "director": 7,
}

# Work modes, from most to least flexible.
WORK_MODES: Rules = {
    "remote": ("zdaln", "home office", "remote"),
    "hybrid": ("hybryd", "hybrid"),
    "office": ("stacjonarn", "full office", "office work"),
}

# Maps each job type to its job board category labels. Labels must match exactly, not by substring.
SPECIALIZATIONS: Rules = {
    "backend": ("backend",),
    "frontend": ("frontend",),
    "fullstack": ("full-stack", "fullstack"),
    "mobile": ("mobile",),
    "qa": ("qa", "testing", "test"),
    "devops": ("devops",),
    "architecture": ("architecture", "architect"),
    "security": ("security",),
    "data": (
        "ai",
        "ml",
        "big data",
        "data science",
        "data analytics",
        "bi",
        "analytics",
    ),
    "business_analysis": ("system analytics", "business analytics"),
    "project_management": (
        "project management",
        "product management",
        "agile",
        "scrum",
    ),
    "sap_erp": ("sap", "erp"),
    "helpdesk_admin": ("helpdesk", "it admin", "support"),
    "embedded": ("embedded",),
    "ux_ui": ("ux", "ui", "design"),
}

# Labels that precede a head-office address.
LOCATION_LABELS = ("siedziba firmy:", "company location:")

# Cities that are recognized anywhere in an address.
CITIES = (
    "warszawa",
    "kraków",
    "wrocław",
    "gdańsk",
    "poznań",
    "łódź",
    "szczecin",
    "lublin",
    "katowice",
    "bydgoszcz",
    "gdynia",
    "rzeszów",
    "białystok",
    "toruń",
    "kielce",
    "olsztyn",
    "opole",
    "zielona góra",
    "gorzów wielkopolski",
    "frankfurt",
    "berlin",
    "vienna",
)

# Suffixes, prefixes and keywords that distinguish region names from city names.
REGION_SUFFIXES = ("skie", "lia")
REGION_PREFIXES = ("kujawsko", "warmińsko")
POLISH_REGION_WORDS = (
    "mazowieckie",
    "śląskie",
    "pomorskie",
    "łódzkie",
    "podkarpackie",
    "lubelskie",
    "świętokrzyskie",
    "lubuskie",
    "opolskie",
    "podlaskie",
)
ENGLISH_REGION_WORDS = (
    "masovian",
    "lesser",
    "silesia",
    "pomeranian",
    "greater",
    "lodz",
    "subcarpathia",
    "lower",
    "lubusz",
    "podlachia",
    "warmian",
    "kujavian",
    "west",
    "holy",
)

# Polish names for regions that the job board lists in English or by their capital.
REGION_NAMES = {
    "masovian": "mazowieckie",
    "lesser poland": "małopolskie",
    "lower silesia": "dolnośląskie",
    "pomeranian": "pomorskie",
    "greater poland": "wielkopolskie",
    "silesian": "śląskie",
    "subcarpathian": "podkarpackie",
    "lodz": "łódzkie",
    "łódź": "łódzkie",
}

# Legal-form suffixes in company names.
LEGAL_FORMS = ("sp. z o.o.", "s.a.", "sa", "sp.k.", "gmbh", "ltd.")

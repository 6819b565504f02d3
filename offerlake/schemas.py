"""Explicit schemas for all datasets, so that empty partitions and all-null columns keep their types."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(StringType())
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()
BOOLEAN = BooleanType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema by appending nullable ``columns`` to the fields of ``base``."""
    return StructType(
        [*(base or ()), *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def select_fields(base: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``base``."""
    return StructType([base[name] for name in names])


LISTING_PAGES = schema(
    fetch_id=LONG,
    search_id=LONG,
    scrap_date=DATE,
    page_no=INT,
    fetched_at=TIMESTAMP_NTZ,
    html=STRING,
)

DETAIL_PAGES = schema(fetch_id=LONG, url=STRING, fetched_at=TIMESTAMP_NTZ, html=STRING)

WEB_PAGES = schema(page_id=LONG, url=STRING, html=STRING)

RAW = schema(
    title_raw=STRING,
    company_raw=STRING,
    date_added_raw=STRING,
    url=STRING,
    page_no=INT,
    card_pos=INT,
    search_id=LONG,
    scrap_date=DATE,
)

# The raw listing columns required by intake.
RAW_LINKS = select_fields(
    RAW, "url", "date_added_raw", "scrap_date", "search_id", "page_no", "card_pos"
)

PAGE_STATUS = schema(
    scrap_date=DATE,
    search_id=LONG,
    page_no=INT,
    fetch_id=LONG,
    n_cards=LONG,
    status=STRING,
)

PARSE_FAILURES = schema(
    fetch_id=LONG, url=STRING, failed_fields=STRING_ARRAY, scrap_date=DATE
)

RUN_LOG = schema(
    scrap_date=DATE,
    n_pages=LONG,
    n_failed_pages=LONG,
    n_cards=LONG,
    n_raw=LONG,
    n_offers=LONG,
    n_known=LONG,
    n_new=LONG,
    n_enriched=LONG,
    total_rows=LONG,
)

DETAILS = schema(
    job_title=STRING,
    company_name=STRING,
    salary_raw=STRING,
    salary_unit_raw=STRING,
    valid_until_raw=STRING,
    location=STRING,
    contract_type=STRING,
    work_schedule=STRING,
    position_level=STRING,
    work_mode=STRING,
    specialization=STRING_ARRAY,
    responsibilities_list=STRING_ARRAY,
    requirements_mandatory=STRING_ARRAY,
    requirements_optional=STRING_ARRAY,
    technologies_required=STRING_ARRAY,
    technologies_optional=STRING_ARRAY,
)

ENRICHED = schema(
    DETAILS, url=STRING, date_added_raw=STRING, offer_id=STRING, scrap_date=DATE
)

CURATED = schema(
    offer_id=STRING,
    job_title=STRING,
    company_name=STRING,
    contract_type=STRING,
    work_schedule=STRING,
    position_level=STRING,
    work_mode=STRING,
    responsibilities_list=STRING_ARRAY,
    requirements_mandatory=STRING_ARRAY,
    requirements_optional=STRING_ARRAY,
    technologies_required=STRING_ARRAY,
    technologies_optional=STRING_ARRAY,
    url=STRING,
    valid_until=DATE,
    date_added=DATE,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    salary_avg=DOUBLE,
    salary_type=STRING,
    salary_period=STRING,
    salary_equiv_monthly=DOUBLE,
    position_rank=INT,
    location_city=STRING,
    location_region=STRING,
    specialization_general=STRING,
    scrap_date=DATE,
)

# ``batch_date`` is the partition column of the curated zone.
CURATED_BATCHES = schema(CURATED, batch_date=DATE)

CLASS_RULES = schema(
    rule_id=LONG, field_name=STRING, rule_rank=INT, term=STRING, class_name=STRING
)

TECH_ALIASES = schema(spelling=STRING, technology=STRING)

TITLE_LABELS = schema(label_id=LONG, job_title=STRING, role=STRING)

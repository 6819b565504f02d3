"""Vocabulary maintenance reports: unmapped job board values and the impact of proposed vocabulary changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    nullif,
    regexp_replace,
    struct,
    trunc,
    when,
)

from offerlake.functions.classes import specialization_tokens
from offerlake.functions.measures import n_offers, total
from offerlake.functions.text import distinct_entries, empty_to_null, lookup_group
from offerlake.functions.vocabulary import UNKNOWN
from offerlake.operators.curation import (
    DEFAULT_VOCABULARY,
    CurationVocabulary,
    normalize,
    with_job_type,
)
from offerlake.operators.dictionary import standardize_tags
from offerlake.operators.skew import lookup_join
from offerlake.sources.scratch import materialize

# Maps each free-text input column to the curated column that shows whether parsing succeeded.
RAW_TO_PARSED_COLUMNS = {
    "salary_raw": "salary_avg",
    "salary_unit_raw": "salary_period",
    "valid_until_raw": "valid_until",
    "date_added_raw": "date_added",
    "location": "location_city",
    "contract_type": "contract_type",
    "work_schedule": "work_schedule",
    "position_level": "position_level",
    "work_mode": "work_mode",
}

# Maps each ``CurationVocabulary`` field to the curated column it determines.
WORDING_TARGET_COLUMNS = {
    "contract_types": "contract_type",
    "work_schedules": "work_schedule",
    "work_modes": "work_mode",
    "position_levels": "position_level",
    "position_ranks": "position_rank",
    "salary_periods": "salary_period",
    "hours_per_month": "salary_equiv_monthly",
    "specializations": "specialization_general",
    "region_names": "location_region",
    "cities": "location_city",
}

# Matches a trailing version after a space, or any non-alphanumeric character except + and # (for C++ and C#).
_VERSION_OR_SYMBOL_PATTERN = r" v?[0-9][0-9.]*\z|[^\p{L}0-9+#]"


def _occurrence_aggregates() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        F.min("scrap_date").alias("first_day"),
        F.max("scrap_date").alias("last_day"),
    ]


def unparsed_values(
    enriched: DataFrame, vocabulary: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return raw values that normalize to null or ``unknown``, with row counts and first and last seen dates.

    Raw values are highly repetitive, so they are aggregated first and each distinct value is normalized once.
    Only ``valid_until_raw`` is normalized once per month, because its year is inferred from the scrape month.
    """
    month = when(
        col("field_name") == "valid_until_raw", trunc("scrap_date", "month")
    ).alias("month")
    unpivoted = enriched.unpivot(
        "scrap_date", list(RAW_TO_PARSED_COLUMNS), "field_name", "raw_text"
    )
    value_counts = unpivoted.groupBy("field_name", "raw_text", month).agg(
        *_occurrence_aggregates()
    )

    # Build a synthetic offer for each raw value, with all other fields null.
    null_cols = {
        field.name: lit(None).cast(field.dataType) for field in enriched.schema
    }
    input_cols = {
        name: when(col("field_name") == name, col("raw_text"))
        for name in RAW_TO_PARSED_COLUMNS
    }
    synthetic_offers = value_counts.withColumns(
        null_cols | input_cols | {"scrap_date": col("month")}
    )
    parsed_cols = (
        nullif(col(name).cast("string"), lit(UNKNOWN))
        for name in RAW_TO_PARSED_COLUMNS.values()
    )
    # The explode blocks predicate pushdown, which would inline every curation expression into the filter.
    unparsed_text = explode(
        array(when(coalesce(*parsed_cols).isNull(), col("raw_text")))
    )
    return (
        normalize(synthetic_offers, vocabulary)
        .withColumn("raw_text", unparsed_text)
        .where("raw_text IS NOT NULL")
        .groupBy("field_name", "raw_text")
        .agg(
            total("n_rows"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


def unmapped_specializations(
    enriched: DataFrame, vocabulary: CurationVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return specialization terms with no job type mapping. ``n_untyped`` counts rows where no other term matches."""
    terms = explode(distinct_entries(specialization_tokens("specialization")))
    return (
        with_job_type(enriched, vocabulary)
        .withColumn("term", terms)
        .where(lookup_group(col("term"), vocabulary.specializations).isNull())
        .groupBy("term")
        .agg(
            *_occurrence_aggregates(),
            count_if(isnull("specialization_general")).alias("n_untyped")
        )
    )


def wording_changes(
    enriched: DataFrame,
    proposed: CurationVocabulary,
    current: CurationVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Count the rows that would change under the ``proposed`` vocabulary, by field, old value and new value."""
    # Compare by repr because dict equality ignores order, and rule order determines precedence.
    affected_cols = [
        column
        for field_name, column in WORDING_TARGET_COLUMNS.items()
        if repr(getattr(proposed, field_name)) != repr(getattr(current, field_name))
    ]
    map_entries = (
        expr for name in affected_cols for expr in (lit(name), col(name).cast("string"))
    )
    value_map = create_map(*map_entries).cast("map<string,string>")
    baseline = normalize(enriched.withColumn("raw", struct("*")), current).select(
        "raw.*", value_map.alias("before")
    )
    return (
        normalize(baseline, proposed)
        .select(
            "scrap_date", "before", explode(value_map).alias("field_name", "new_value")
        )
        .withColumn("old_value", col("before")[col("field_name")])
        .where("NOT (old_value <=> new_value)")
        .groupBy("field_name", "old_value", "new_value")
        .agg(*_occurrence_aggregates())
    )


def _with_stem(spellings: DataFrame) -> DataFrame:
    stripped = empty_to_null(regexp_replace("spelling", _VERSION_OR_SYMBOL_PATTERN, ""))
    return spellings.withColumn("stem", coalesce(stripped, "spelling"))


def suggest_tech_aliases(offers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Suggest an entry to review for each required tag that is missing from the alias dictionary.

    A ``spelling`` that differs from a known alias only by symbols, spaces or a version maps to that alias's
    ``technology``. Other spellings are flagged ``is_new`` and named after their most frequent variant.
    """
    unmatched_tags = standardize_tags(offers, aliases).where("missed")
    offer_tags = unmatched_tags.groupBy("offer_id", "spelling").agg(
        F.min("tag").alias("tag")
    )
    variants = materialize(
        _with_stem(offer_tags.groupBy("spelling", "tag").agg(n_offers()))
    )

    top_variants = variants.groupBy("stem").agg(
        F.min(struct(-col("n_offers"), "tag"))["tag"].alias("usual")
    )
    known_stems = (
        _with_stem(aliases).groupBy("stem").agg(F.min("technology").alias("known"))
    )
    spellings = variants.groupBy("spelling", "stem").agg(total("n_offers"))
    return lookup_join(
        spellings,
        top_variants.join(known_stems, "stem", "left"),
        ["stem"],
        spread_by=["spelling"],
    ).select(
        "spelling",
        coalesce("known", "usual").alias("technology"),
        "n_offers",
        isnull("known").alias("is_new"),
    )

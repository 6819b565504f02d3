"""Apply user-supplied classification rules and technology aliases to offer text."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    count_if,
    create_map,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from offerlake.functions.text import constant, empty_to_null, distinct_non_null
from offerlake.functions.vocabulary import UNKNOWN
from offerlake.operators.skew import lookup_join

# Up to this many rules are compiled into expressions. A larger rule table is joined instead.
MAX_COMPILED_RULES = 300

_ROW_KEY = ("url", "scrap_date")
_PREFIX_LENGTH = 4
# Token characters for technology names, so "java" does not match "javascript" and "c" does not match "c++".
_NAME_CHARACTER = r"[\p{L}0-9+#]"


def classify_by_rules(
    offers: DataFrame, rules: DataFrame, max_compiled: int = MAX_COMPILED_RULES
) -> DataFrame:
    """Return the highest-priority matching rule for each ``(url, scrap_date)`` and text column that has rules.

    A rule matches if its term is a case-insensitive literal substring of the column. The lowest
    ``(rule_rank, rule_id)`` takes priority. The class defaults to ``unknown`` if no rule matches.
    """
    text_columns = [name for name, dtype in offers.dtypes if dtype == "string"]
    applicable_rules = rules.where(col("field_name").isin(text_columns)).withColumn(
        "term", lower("term")
    )
    sorted_rules = applicable_rules.orderBy("rule_rank", "rule_id").take(
        max_compiled + 1
    )
    classified = (
        _classify_with_expressions(offers, sorted_rules)
        if 0 < len(sorted_rules) <= max_compiled
        else _classify_with_prefix_join(offers, applicable_rules)
    )
    class_name = coalesce("class_name", lit(UNKNOWN)).alias("class_name")
    return classified.select(*_ROW_KEY, "field_name", class_name, "rule_id")


def _classify_with_expressions(offers: DataFrame, rules: list[Row]) -> DataFrame:
    """Match rules with one expression per column, shuffling only row keys and matched rule indices."""
    fields = sorted({rule.field_name for rule in rules})

    def find_first_match(field: str) -> Column:
        text = col(f"_lower_{field}")
        match_exprs = (
            when(text.contains(rule.term), i)
            for i, rule in enumerate(rules)
            if rule.field_name == field
        )
        return coalesce(*match_exprs)

    lowercased = offers.withColumns(
        {f"_lower_{field}": lower(field) for field in fields}
    )
    matched = lowercased.select(
        *_ROW_KEY, array(*map(find_first_match, fields)).alias("winners")
    ).distinct()
    return matched.select(
        *_ROW_KEY, posexplode("winners").alias("field", "winner")
    ).withColumns(
        {
            "field_name": get(lit(fields), "field"),
            "class_name": get(
                constant([rule.class_name for rule in rules], "array<string>"), "winner"
            ),
            "rule_id": get(
                constant([rule.rule_id for rule in rules], "array<bigint>"), "winner"
            ),
        }
    )


def _classify_with_prefix_join(offers: DataFrame, rules: DataFrame) -> DataFrame:
    """Join character n-grams to term prefixes, so each text is checked only against candidate rules."""
    fields = sorted(rules.agg(collect_set("field_name")).first()[0])
    text_by_field = create_map(
        *(expr for field in fields for expr in (lit(field), lower(field)))
    )
    texts = offers.select(
        *_ROW_KEY,
        explode(text_by_field.cast("map<string,string>")).alias("field_name", "text"),
    )

    ngrams = (
        regexp_extract_all("text", lit(f"(?s)(?=(.{{{n}}}))"))
        for n in range(1, _PREFIX_LENGTH + 1)
    )
    join_keys = array_distinct(concat(array(lit("")), *ngrams))
    candidates = lookup_join(
        texts.distinct().withColumn("anchor", explode_outer(join_keys)),
        rules.withColumn("anchor", substring("term", 1, _PREFIX_LENGTH)),
        keys=["field_name", "anchor"],
        spread_by=_ROW_KEY,
    )
    match = when(contains("text", "term"), struct("rule_rank", "rule_id", "class_name"))
    return (
        candidates.groupBy(*_ROW_KEY, "field_name")
        .agg(F.min(match).alias("winner"))
        .select("*", "winner.*")
    )


def standardize_tags(offers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per required tag, with its ``position``, canonical ``technology`` and ``missed`` flag.

    Tags not found in ``aliases`` are flagged and keep their original spelling. Every offer also gets a row with
    a null ``technology`` to preserve offers without tags.
    """
    entries = concat(array(lit("")), coalesce("technologies_required", array()))
    tag = empty_to_null(trim("entry"))
    tags = offers.select(
        "*", posexplode(entries).alias("position", "entry")
    ).withColumn("tag", tag)
    joined = lookup_join(
        tags.withColumn("spelling", lower("tag")),
        aliases,
        ["spelling"],
        spread_by=_ROW_KEY,
    )
    is_unmatched = isnotnull("tag") & isnull("technology")
    return joined.withColumns(
        {"missed": is_unmatched, "technology": coalesce("technology", "tag")}
    )


def lookup_technologies(offers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return distinct canonical ``technologies`` in tag order and the lookup miss count per ``(url, scrap_date)``."""
    offer_tags = offers.select(*_ROW_KEY, "technologies_required").distinct()
    ordered_technologies = sort_array(collect_list(struct("position", "technology")))[
        "technology"
    ]
    # Grouping by the same columns as distinct() avoids a second shuffle. URLs share a common prefix, so a
    # leading hash lets most key comparisons finish within the first few bytes.
    aggregated = (
        standardize_tags(offer_tags, aliases)
        .groupBy(xxhash64("url"), *offer_tags.columns)
        .agg(
            distinct_non_null(ordered_technologies).alias("found"),
            count_if("missed").cast("int").alias("n_missed"),
        )
    )
    return aggregated.select(
        *_ROW_KEY,
        when(size("found") > 0, col("found")).alias("technologies"),
        "n_missed",
    )


def extract_technology_mentions(offers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find dictionary technologies in each offer's mandatory requirements and flag those that are also tagged.

    If an alias matches on token boundaries, its first token must be a token of the text. An equi-join on that
    token scales to any dictionary size, and only the resulting candidate pairs are checked for a full match.
    """
    token_pattern = f"{_NAME_CHARACTER}+"
    escaped = regexp_replace("spelling", r"\p{Punct}", r"\\$0")
    whole_word_pattern = concat(
        lit(f"(?<!{_NAME_CHARACTER})"), escaped, lit(f"(?!{_NAME_CHARACTER})")
    )
    alias_patterns = aliases.withColumns(
        {
            "word": regexp_extract("spelling", token_pattern, 0),
            "pattern": whole_word_pattern,
        }
    )

    # Match tags and requirements together to avoid joining the results afterwards.
    requirements_and_tags = concat(
        "requirements_mandatory", coalesce("technologies_required", array())
    )
    entries = offers.select(
        "*", posexplode(requirements_and_tags).alias("position", "entry")
    ).select(
        "offer_id",
        "position",
        (col("position") >= size("requirements_mandatory")).alias("is_tag"),
        lower("entry").alias("text"),
    )
    # The empty string is the join key for aliases that contain no token characters.
    tokens = array_union(
        regexp_extract_all("text", lit(token_pattern), 0), array(lit(""))
    )
    candidates = lookup_join(
        entries.withColumn("word", explode(tokens)),
        alias_patterns,
        ["word"],
        ["offer_id"],
    )

    is_mention = "spelling != '' AND (spelling = word OR (contains(text, spelling) AND text RLIKE pattern))"
    return (
        candidates.where(f"if(is_tag, trim(text) = spelling, {is_mention})")
        .select("offer_id", "technology", "position", "is_tag")
        .distinct()
        .groupBy("offer_id", "technology")
        .agg(
            count_if(~col("is_tag")).alias("n_bullets"),
            bool_or("is_tag").alias("is_tagged"),
        )
        .where("n_bullets > 0")
    )

"""Normalize Polish and English job titles to canonical roles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
)

from offerlake.functions.measures import n_offers, total
from offerlake.functions.text import (
    any_of,
    distinct_entries,
    lookup_group,
    normalize_whitespace,
)
from offerlake.models.roles import predict_roles
from offerlake.operators.components import connected_components, assign_components
from offerlake.operators.current import explode_technologies_with_total
from offerlake.operators.skew import lookup_join
from offerlake.sources.scratch import materialize

# Title prefixes that indicate seniority rather than the role.
SENIORITY_WORDS = tuple(
    "trainee intern junior mid regular senior lead principal praktykant stażysta młodszy starszy główny".split()
    + "praktykantka stażystka młodsza starsza główna".split()
)
# Ranks that indicate seniority only when followed by a dash; otherwise they are the role itself.
RANK_PREFIXES = (
    "team leader",
    "team lead",
    "director",
    "kierownik zespołu",
    "dyrektor",
)

# Maps each canonical English title word to its Polish forms and alternative spellings.
GLOSSARY = {
    "": ("ds.", "of", "for", "i", "and"),
    "analyst": ("analityk", "analityczka"),
    "app": ("aplikacji", "application", "applications"),
    "architect": ("architekt", "architektka"),
    "business": ("biznesowy", "biznesowa", "biznesowo"),
    "consultant": ("konsultant", "konsultantka", "wdrożeniowiec"),
    "data": ("danych",),
    "designer": ("projektant", "projektantka"),
    "developer": ("programista", "programistka", "deweloper", "twórca", "programmer"),
    "embedded": ("wbudowanych",),
    "engineer": ("inżynier", "inżynierka"),
    "game": ("gier",),
    "manager": ("kierownik", "kierowniczka", "menedżer"),
    "mobile": ("mobilny", "mobilnych"),
    "network": ("sieci", "sieciowy"),
    "platform": ("platformy",),
    "product": ("produktu",),
    "project": ("projektu", "projektów"),
    "security": ("bezpieczeństwa",),
    "software": ("oprogramowania",),
    "solution": ("rozwiązań", "solutions"),
    "specialist": ("specjalista", "specjalistka"),
    "support": ("wsparcia", "helpdesk"),
    "system": ("systemowy", "systemów", "systems"),
    "technician": ("technik",),
    "test": ("tester", "testerka", "testów", "qa"),
}

_SENIORITY_PATTERN = (
    rf"^(?:{any_of(SENIORITY_WORDS)}(?: ?[/-] ?| )|{any_of(RANK_PREFIXES)} - )++"
)
# Matches parenthesized text, emoji and other symbols that never appear in a role name.
_NOISE_PATTERN = r"\([^()]*\)|[^\p{L}\p{M}\d+#&./|,-]"
_SUFFIX_PATTERN = "(?: [-/] | ?[|,]).*"
_MIN_ROLE_WORDS = 2


def _extract_role_phrase(title_col: str) -> Column:
    """Extract the lowercase role phrase from a job title."""
    cleaned = normalize_whitespace(
        regexp_replace(translate(lower(title_col), "–—", "--"), _NOISE_PATTERN, " ")
    )
    return regexp_replace(
        regexp_replace(cleaned, _SENIORITY_PATTERN, ""), _SUFFIX_PATTERN, ""
    )


def _normalize_phrase(phrase_col: str) -> Column:
    """Translate a phrase into English tokens, sorted because word order differs between Polish and English."""
    words = split(
        regexp_replace(phrase_col, r"\b(back|front|full)[ -](end|stack)\b", "$1$2"),
        "[ /-]",
    )
    translated = transform(
        words, lambda word: coalesce(lookup_group(word, GLOSSARY), word)
    )
    return sort_array(distinct_entries(translated))


def _strip_technology_suffix(titles: DataFrame, tags: DataFrame) -> DataFrame:
    """Strip the longest suffix that matches a known technology tag from each ``phrase`` in ``titles``."""
    n_words = "size(split(phrase, ' '))"
    splits = titles.selectExpr(
        "*",
        f"explode(sequence(least({_MIN_ROLE_WORDS}, {n_words}), {n_words})) AS n_kept",
    )
    suffixes = splits.withColumn(
        "tag", expr(f"substring_index(phrase, ' ', n_kept - {n_words})")
    )
    known_tags = tags.select("tag", lit(True).alias("is_tag")).distinct()
    return (
        lookup_join(suffixes, known_tags, ["tag"], spread_by=["job_title"])
        .where("is_tag OR tag = ''")
        .groupBy(*titles.columns)
        .agg(F.min("n_kept").alias("n_kept"))
        .withColumn("phrase", expr("substring_index(phrase, ' ', n_kept)"))
        .drop("n_kept")
    )


def _assign_role_names(titles: DataFrame) -> DataFrame:
    """Pick one ``role`` name per ``meaning``, preferring predicted phrases, then English, then the most frequent."""
    is_english = size(array_except(split("phrase", " "), "meaning")) == 0
    role_name = F.max(
        struct(isnotnull("learnt_role"), is_english, "n_offers", "phrase")
    )["phrase"]
    phrases = (
        titles.where("size(meaning) > 0")
        .groupBy("meaning", "phrase", "learnt_role")
        .agg(total("n_offers"))
    )
    return phrases.groupBy("meaning").agg(
        role_name.alias("role"), F.sum("n_offers").alias("role_offers")
    )


def _tag_profiles(titles: DataFrame, tags: DataFrame) -> DataFrame:
    """Build an L2-normalized tag frequency vector for each role, with one ``weight`` per role and tag."""
    role_tags = lookup_join(
        tags, titles.select("job_title", "role"), ["job_title"], spread_by=["tag"]
    )
    counts = materialize(role_tags.groupBy("role", "tag").agg(total("n_offers")))
    norms = counts.groupBy("role").agg(expr("sqrt(sum(pow(n_offers, 2))) AS length"))
    return lookup_join(counts, norms, ["role"], ["tag"]).selectExpr(
        "role", "tag", "n_offers / length AS weight"
    )


def _link_similar_roles(
    roles: DataFrame, profiles: DataFrame, min_similarity: float
) -> DataFrame:
    """Link each role to the most frequent role for each of its words, if their tag profiles are similar enough."""
    words = roles.withColumn("word", explode("meaning"))
    hubs = words.groupBy("word").agg(
        F.max(struct("role_offers", "role"))["role"].alias("hub")
    )
    candidates = (
        lookup_join(words, hubs, ["word"], ["role"])
        .where("role != hub")
        .select("role", "hub")
        .distinct()
    )
    weights = lookup_join(
        profiles, candidates, ["role"], spread_by=["tag"], how="inner"
    )
    weight_pairs = lookup_join(
        weights,
        profiles.toDF("hub", "tag", "hub_weight"),
        ["hub", "tag"],
        ["role"],
        how="inner",
    )
    similarities = weight_pairs.groupBy("role", "hub").agg(
        expr("sum(weight * hub_weight) AS cosine")
    )
    return similarities.where(col("cosine") >= min_similarity).select("role", "hub")


def canonical_job_titles(
    offers: DataFrame, labels: DataFrame | None = None, min_similarity: float = 0.9
) -> DataFrame:
    """Map each distinct ``job_title`` to a canonical ``role`` and ``role_family``, with offer counts.

    Seniority prefixes and technology suffixes (derived from the offers' tags) are stripped first. A model trained
    on the manual ``labels`` (job_title, role), if given, then predicts the role regardless of the title's language.
    Titles that resemble no labelled example are grouped into roles by their glossary translation. Roles that share
    a word are merged into one ``role_family`` if their required technologies have a cosine similarity of at least
    ``min_similarity``. Titles without any words get a null role.
    """
    exploded = explode_technologies_with_total(offers.where("job_title IS NOT NULL"))
    counts = materialize(
        exploded.groupBy("job_title", lower(trim("technology")).alias("tag")).agg(
            n_offers()
        )
    )
    tags = counts.where("tag IS NOT NULL")
    phrases = counts.where("tag IS NULL").select(
        "job_title", "n_offers", _extract_role_phrase("job_title").alias("phrase")
    )
    titles = _strip_technology_suffix(phrases, tags)
    if labels is None:
        titles = titles.withColumn("learnt_role", lit(None).cast("string"))
    else:
        labelled = _strip_technology_suffix(
            labels.select(
                "job_title", "role", _extract_role_phrase("job_title").alias("phrase")
            ),
            tags,
        )
        titles = predict_roles(materialize(titles), materialize(labelled))
    titles = titles.withColumn("phrase", coalesce("learnt_role", "phrase"))
    titles = materialize(titles.withColumn("meaning", _normalize_phrase("phrase")))

    roles = materialize(_assign_role_names(titles))
    titles = lookup_join(titles, roles, ["meaning"], spread_by=["job_title"])
    components = connected_components(
        _link_similar_roles(roles, _tag_profiles(titles, tags), min_similarity)
    )
    families = assign_components(
        roles, "role", components, weight="role_offers"
    ).selectExpr("role", "leader AS role_family")
    titles_with_family = lookup_join(
        titles, families, ["role"], spread_by=["job_title"]
    )
    return titles_with_family.select(
        "job_title", "role", "role_family", "n_offers", "role_offers"
    )

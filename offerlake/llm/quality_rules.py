"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff does not generalize across languages, and a fixed percentile drops good text from clean sources while
keeping low-quality text from noisy ones. Each rule therefore uses Tukey's outer fences around its group's quartiles.
Quartiles are estimated from per-task sketches that Spark merges by source, then by language and for the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from offerlake.llm.quantiles import estimate_quantiles, build_sketch
from offerlake.llm.signals import COUNTS, text_counts, text_shares
from offerlake.operators.skew import lookup_join
from offerlake.sources.scratch import materialize
from offerlake.sources.tables import unique_column_name

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_GROUP_DOCS = 100


@dataclass(frozen=True)
class OutlierRule:
    """Rejects texts whose ``signal`` is more than ``reach`` interquartile ranges (IQR) above Q3 or below Q1.

    The IQR has a lower bound of ``min_spread``: most prose has no symbols or duplicate lines, and a single
    occurrence must not make a text an outlier.
    """

    signal: str
    min_spread: float
    reach: float = 3.0

    def fences(self, quartiles: Column) -> Column:
        """Return a struct with the ``low`` and ``high`` bounds of the accepted range."""
        margin = self.reach * greatest(
            quartiles[1] - quartiles[0], lit(self.min_spread)
        )
        return struct(
            (quartiles[0] - margin).alias("low"), (quartiles[1] + margin).alias("high")
        )


RULES = (
    OutlierRule("word_length", min_spread=1.0),
    OutlierRule("symbols_per_word", min_spread=0.04),
    OutlierRule("capital_share", min_spread=0.1),
    OutlierRule("dup_line_share", min_spread=0.12),
)


def _fails_base_check(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _null_safe_join_key(*columns: str) -> Column:
    """Build a struct join key in which nulls compare equal."""
    return struct(*(col(name).cast("string").alias(name) for name in columns))


def fit_thresholds(
    docs: DataFrame,
    rules: Sequence[OutlierRule] = RULES,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Compute every rule's ``fences`` per ``lang`` and ``source``, treating null as a distinct group value.

    Fitting uses all texts that pass the base check. A group with fewer than ``min_docs`` such texts falls back to
    its language's fences, and a language with too few falls back to the corpus-wide fences.
    """
    counts = col("counts")
    values = array(
        *(
            when(~_fails_base_check(counts), text_shares(counts)[rule.signal])
            for rule in rules
        )
    )
    signals_df = docs.select("lang", "source", text_counts().alias("counts"))
    signals_df = signals_df.select(
        "lang", "source", posexplode_outer(values).alias("rule_no", "value")
    )
    sketches = materialize(
        build_sketch(signals_df, ["lang", "source", "rule_no"], col("value"))
    )

    def compute_fences(keys: list[str], min_values: int) -> DataFrame:
        quartiles = estimate_quantiles(sketches, [*keys, "rule_no"], [0.25, 0.75])
        rule_quartiles = (
            F.max(when(col("rule_no") == i, col("quantiles")))
            for i in range(len(rules))
        )
        fences = struct(
            *(
                rule.fences(pair).alias(rule.signal)
                for rule, pair in zip(rules, rule_quartiles)
            )
        )
        return quartiles.groupBy(*keys).agg(
            when(F.max("n_values") >= min_values, fences).alias("fences")
        )

    group_fences = compute_fences(["lang", "source"], min_docs).withColumn(
        "language", _null_safe_join_key("lang")
    )
    lang_fences = compute_fences(["lang"], min_docs).select(
        _null_safe_join_key("lang").alias("language"), col("fences").alias("wider")
    )
    resolved_fences = coalesce("fences", "wider", compute_fences([], 1).scalar()).alias(
        "fences"
    )
    return lookup_join(
        group_fences, lang_fences, ["language"], spread_by=["source"]
    ).select("lang", "source", resolved_fences)


def apply_rules(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Check each text against the ``thresholds`` for its ``lang`` and ``source``, fitted on ``docs`` by default.

    Returns every row of ``docs`` with these columns added or replaced: the ``text_counts`` fields; ``base_failed``
    (fewer than ten words, including null and empty texts, or over 20% repeated words); ``failed_rules``; and
    ``kept`` (all checks passed). Bounds are inclusive, and groups without thresholds get only the base check.
    """
    key_col, fences_col, counts_col = (
        unique_column_name(base_name, docs)
        for base_name in ("group", "fences", "counts")
    )
    fences_df = thresholds if thresholds is not None else fit_thresholds(docs)
    signals = fences_df.schema["fences"].dataType.names
    fences_df = fences_df.select(
        _null_safe_join_key("lang", "source").alias(key_col),
        col("fences").alias(fences_col),
    )
    counts_df = docs.withColumns(
        {key_col: _null_safe_join_key("lang", "source"), counts_col: text_counts()}
    )
    joined = lookup_join(counts_df, fences_df, [key_col], spread_by=["doc_id"])

    ratios = text_shares(col(counts_col))
    bounds = col(fences_col)
    violations = [
        when(~ratios[s].between(bounds[s]["low"], bounds[s]["high"]), lit(s))
        for s in signals
    ]
    base_failed = _fails_base_check(col(counts_col))
    failed_rules = array_compact(array(*violations))
    result_cols = {
        "base_failed": base_failed,
        "failed_rules": failed_rules,
        "kept": ~base_failed & (size(failed_rules) == 0),
    }
    return joined.withColumns(
        {name: col(counts_col)[name] for name in COUNTS} | result_cols
    ).drop(key_col, fences_col, counts_col)

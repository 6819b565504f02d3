"""Queries on the technologies required by current offers."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.analytics import salaries, technologies
from offerlake.queries.inputs import (
    CURRENT_OFFERS_SQL,
    OFFER_TAGS_SQL,
    read_current_offers,
)
from offerlake.sources.tables import read_table

TECHNOLOGY_DEMAND_SQL = f"""
SELECT technology, count(*) FILTER (list_contains(technologies_required, technology)) AS n_required,
    count(*) FILTER (list_contains(technologies_optional, technology)) AS n_optional
FROM (
    SELECT *, unnest(list_distinct(list_concat(technologies_required, technologies_optional))) AS technology
    FROM {CURRENT_OFFERS_SQL}
) WHERE technology <> '' GROUP BY technology
"""


def technology_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers that require each technology and those that list it as optional."""
    return technologies.technology_demand(read_current_offers(spark, data_dir))


TECHNOLOGY_TREND_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', date_added)::DATE AS posted_month, count(*) AS n_all
    FROM {CURRENT_OFFERS_SQL} GROUP BY ALL
),
shares AS (
    SELECT technology, posted_month, count(*) AS n_offers, count(*) / any_value(n_all) AS offer_share
    FROM {OFFER_TAGS_SQL} JOIN months ON posted_month = date_trunc('month', date_added) GROUP BY ALL
)
SELECT s.*, if(m.n_all IS NULL, NULL, coalesce(p.offer_share, 0)) AS prev_share
FROM shares s
LEFT JOIN months m ON m.posted_month = s.posted_month - INTERVAL 1 MONTH
LEFT JOIN shares p ON p.technology = s.technology AND p.posted_month = m.posted_month
"""


def technology_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's monthly share of new postings alongside the previous month's share."""
    return technologies.technology_trend(read_current_offers(spark, data_dir))


TOP_TECHNOLOGIES_SQL = f"""
WITH offers AS (SELECT *, count(*) OVER (PARTITION BY specialization_general) AS n_all FROM {CURRENT_OFFERS_SQL}),
counts AS (
    SELECT specialization_general, n_all, coalesce(a.technology, tag) AS technology,
        count(DISTINCT offer_id) AS n_offers
    FROM (SELECT *, trim(unnest(tags), ' ') AS tag FROM offers) LEFT JOIN tech_aliases a ON spelling = lower(tag)
    WHERE tag <> '' AND specialization_general IS NOT NULL GROUP BY 1, 2, 3
)
SELECT specialization_general,
    (row_number() OVER (PARTITION BY specialization_general ORDER BY n_offers DESC, technology))::INTEGER AS tech_rank,
    technology, n_offers, n_offers / n_all AS offer_share
FROM counts QUALIFY tech_rank <= 10
"""


def top_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently required technologies per job type, after resolving aliases."""
    aliases = read_table(spark, data_dir, "tech_aliases")
    return technologies.top_technologies(read_current_offers(spark, data_dir), aliases)


TECHNOLOGY_PREMIUM_SQL = f"""
WITH ratios AS (
    SELECT tags, salary_equiv_monthly AS salary,
        salary_equiv_monthly / avg(salary_equiv_monthly) OVER (PARTITION BY position_level, contract_type) AS ratio
    FROM {CURRENT_OFFERS_SQL} WHERE salary_equiv_monthly BETWEEN 2000 AND 200000
)
SELECT technology, count(*) AS n_offers, avg(salary) AS avg_salary, avg(ratio) AS pay_index
FROM (SELECT *, unnest(tags) AS technology FROM ratios) GROUP BY ALL
"""


def technology_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's salary premium relative to offers of the same seniority and contract type."""
    return salaries.technology_premium(read_current_offers(spark, data_dir))


TECHNOLOGY_PAIRS_SQL = f"""
WITH tagged AS (SELECT offer_id, technology, count(*) OVER (PARTITION BY technology) AS n FROM {OFFER_TAGS_SQL})
SELECT *, n_both * (SELECT count(DISTINCT offer_id) FROM tagged) / (n_a * n_b) AS lift,
    n_both / (n_a + n_b - n_both) AS jaccard
FROM (
    SELECT a.technology AS tech_a, b.technology AS tech_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM tagged a JOIN tagged b ON a.offer_id = b.offer_id AND a.technology < b.technology GROUP BY ALL
)
"""


def technology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, lift and Jaccard similarity for pairs of required technologies."""
    return technologies.technology_pairs(read_current_offers(spark, data_dir))


TECHNOLOGY_STACKS_SQL = f"""
WITH RECURSIVE tagged AS (SELECT offer_id, technology FROM {OFFER_TAGS_SQL}),
total AS (SELECT count(DISTINCT offer_id) AS n FROM tagged),
stacks AS (
    SELECT offer_id, [technology] AS technologies FROM tagged
    UNION ALL
    SELECT offer_id, list_append(technologies, technology) FROM stacks JOIN tagged USING (offer_id)
    WHERE len(technologies) < 4 AND technology > technologies[-1]
    QUALIFY count(*) OVER (PARTITION BY technologies, technology) >= greatest(5, (SELECT n FROM total) / 500)
)
SELECT technologies, len(technologies)::INTEGER AS stack_size, count(*) AS n_offers,
    count(*) / (SELECT n FROM total) AS offer_share
FROM stacks WHERE len(technologies) > 1 GROUP BY technologies
"""


def technology_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four required technologies."""
    return technologies.technology_stacks(read_current_offers(spark, data_dir))


TECHNOLOGY_FAMILIES_SQL = f"""
WITH RECURSIVE counts AS (SELECT technology, count(*) AS n_offers FROM {OFFER_TAGS_SQL} GROUP BY technology),
links AS (
    SELECT unnest([tech_a, tech_b]) AS technology, unnest([tech_b, tech_a]) AS other
    FROM ({TECHNOLOGY_PAIRS_SQL}) WHERE n_both >= 5 AND 5 * n_both >= n_a + n_b - n_both
),
reach AS (
    SELECT technology, technology AS other FROM counts
    UNION SELECT r.technology, l.other FROM reach r JOIN links l ON l.technology = r.other
)
SELECT c.technology, c.n_offers, first(o.technology ORDER BY o.n_offers DESC, o.technology) AS family_name,
    count(*) AS family_size
FROM counts c JOIN reach r ON r.technology = c.technology JOIN counts o ON o.technology = r.other
GROUP BY c.technology, c.n_offers
"""


def technology_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group technologies into families using connected components over strongly co-occurring pairs."""
    return technologies.technology_families(read_current_offers(spark, data_dir))

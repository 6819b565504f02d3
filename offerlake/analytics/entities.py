"""Entity resolution for vacancies posted under multiple ids and employers listed under multiple names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    size,
    when,
)

from offerlake.functions.identity import normalize_company_name, strip_padding
from offerlake.functions.measures import n_offers
from offerlake.functions.text import empty_to_null, fingerprint
from offerlake.operators.components import (
    connected_components,
    build_edges_by_key,
    relabel_nodes,
    assign_components,
)
from offerlake.operators.intake import LOOKBACK_DAYS, extract_keyed_listings
from offerlake.operators.skew import lookup_join
from offerlake.sources.scratch import materialize


def _with_text_fingerprints(offers: DataFrame) -> DataFrame:
    """Return each offer's title and responsibilities fingerprints as ``texts``, scoped to its employer and city."""
    scope_cols = ("company_name", empty_to_null("location_city").alias("city"))
    title_hash = when(isnotnull("job_title"), fingerprint(*scope_cols, "job_title"))
    responsibilities_hash = when(
        size("responsibilities_list") > 0,
        fingerprint(*scope_cols, "responsibilities_list"),
    )
    fingerprints = when(
        isnotnull("company_name"), array(title_hash, responsibilities_hash)
    )
    return offers.select("offer_id", "scrap_date", fingerprints.alias("texts"))


def _first_offer_per_run(postings: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize each fingerprint's days into runs and map each day to its run's first offer. Skip one-offer runs."""
    daily = postings.groupBy("text", "scrap_date").agg(
        F.min("offer_id").alias("first_id"), n_offers()
    )
    date_window = Window.partitionBy("text").orderBy("scrap_date")
    adjacency_flags = {
        "follows": datediff("scrap_date", lag("scrap_date").over(date_window))
        <= max_gap_days,
        "is_followed": datediff(lead("scrap_date").over(date_window), "scrap_date")
        <= max_gap_days,
    }
    first_offer_id = last(expr("if(follows, null, first_id)"), ignorenulls=True).over(
        date_window
    )
    runs = daily.withColumns(adjacency_flags).withColumn("opener", first_offer_id)
    return runs.where("n_offers > 1 OR follows OR is_followed").select(
        "text", "scrap_date", "opener"
    )


def repost_groups(offers: DataFrame, max_gap_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Label each offer with the smallest id and the size of its repost group.

    Offers from the same employer and city are linked if they share a title or responsibilities and were
    loaded at most ``max_gap_days`` apart. To avoid generating pairs, each fingerprint's days are split into
    runs at any longer gap. The graph uses runs as nodes and offers that belong to two runs as edges,
    so any number of duplicates of an offer collapse into a single node.
    """
    fingerprinted = materialize(_with_text_fingerprints(offers))
    postings = fingerprinted.withColumn("text", explode("texts")).where(
        "text IS NOT NULL"
    )
    run_members = lookup_join(
        postings,
        _first_offer_per_run(postings, max_gap_days),
        ["text", "scrap_date"],
        ["offer_id"],
        "inner",
    )
    reposts = materialize(
        run_members.groupBy("offer_id").agg(
            F.min("opener").alias("run"), F.max("opener").alias("other")
        )
    )
    labels = relabel_nodes(
        reposts.drop("other"),
        "run",
        connected_components(reposts.select("run", "other")),
    )
    return assign_components(
        fingerprinted.select("offer_id"), "offer_id", labels
    ).withColumnRenamed("leader", "group_id")


def employer_resolution(raw: DataFrame) -> DataFrame:
    """Map each company name in the listings to a canonical ``employer``, its most frequent name variant.

    Names are linked if they differ only in case and legal form, or if the same offer was listed under both.
    """
    listings = extract_keyed_listings(raw).select(
        strip_padding("company_raw").alias("company_name"), "offer_id"
    )
    company_offers = materialize(listings.where("company_name != ''").distinct())
    names = materialize(company_offers.groupBy("company_name").agg(n_offers()))
    same_name_edges = build_edges_by_key(
        names.withColumn("stem", normalize_company_name("company_name")),
        "company_name",
        "stem",
    )
    same_offer_edges = build_edges_by_key(company_offers, "company_name", "offer_id")
    employers = assign_components(
        names,
        "company_name",
        connected_components(same_name_edges.union(same_offer_edges)),
        weight="n_offers",
    )
    return employers.selectExpr(
        "company_name", "leader AS employer", "n_offers", "group_size AS n_names"
    )

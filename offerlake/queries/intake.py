"""Queries over raw listings and the history: new offer detection, listing duration and employer resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.analytics import entities, funnel, listings
from offerlake.operators import intake
from offerlake.plans.listed_offers import summarize_days
from offerlake.queries.inputs import CARDS_SQL, CURRENT_OFFERS_SQL, open_page_archive
from offerlake.sources.files import overwrite_table
from offerlake.sources.scratch import scratch_folder
from offerlake.sources.tables import read_table, table_path
from offerlake.sources.zones import raw_zone

FIRST_CARDS_SQL = f"""(
    SELECT scrap_date, offer_id, url, date_added_raw, search_id, page_no, card_pos FROM {CARDS_SQL}
    QUALIFY row_number() OVER (PARTITION BY scrap_date, offer_id ORDER BY search_id, page_no, card_pos) = 1
)"""


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def _read_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.get_lookback_history(
        _read_raw_listings(spark, data_dir),
        read_table(spark, data_dir, "offer_history"),
    )


DEDUP_LISTINGS_SQL = f"""
SELECT * FROM {FIRST_CARDS_SQL} JOIN (
    SELECT scrap_date, offer_id, count(DISTINCT (search_id, page_no, card_pos)) AS n_cards,
        count(DISTINCT url) AS n_urls
    FROM {CARDS_SQL} GROUP BY ALL
) USING (scrap_date, offer_id)
"""


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by day and offer, keeping the first card in crawl order and adding card and URL counts."""
    return intake.dedup_by_offer_with_counts(
        intake.extract_keyed_listings(_read_raw_listings(spark, data_dir))
    )


NEW_OFFERS_SQL = f"""
SELECT * FROM {FIRST_CARDS_SQL} c WHERE NOT EXISTS (
    SELECT 1 FROM offer_history h
    WHERE h.offer_id = c.offer_id AND h.scrap_date BETWEEN c.scrap_date - 45 AND c.scrap_date - 1
)
"""


def new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's listed offers that have no history row in the preceding 45 days."""
    return intake.find_new_offers(
        _read_raw_listings(spark, data_dir), _read_recent_history(spark, data_dir)
    )


KNOWN_OFFER_IDS_SQL = """
SELECT DISTINCT offer_id FROM offer_history
WHERE offer_id IS NOT NULL AND (SELECT max(scrap_date) FROM raw_listings) - scrap_date BETWEEN 1 AND 45
"""


def known_offer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer IDs to skip on the latest listing date, for use by a fetcher outside Spark."""
    history = read_table(spark, data_dir, "offer_history")
    run_date = _read_raw_listings(spark, data_dir).agg(F.max("scrap_date")).first()[0]
    return intake.get_known_offer_ids(
        intake.filter_recent_history(history, run_date)
        if run_date
        else history.where("false")
    )


FETCH_QUEUE_SQL = f"""
SELECT scrap_date,
    (row_number() OVER (PARTITION BY scrap_date ORDER BY search_id, page_no, card_pos))::INTEGER AS queue_pos,
    offer_id, url, count(*) OVER (PARTITION BY scrap_date) AS n_new
FROM ({NEW_OFFERS_SQL}) QUALIFY queue_pos <= 20000
"""


def fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's fetch queue from the first 20,000 new offers in crawl order."""
    return intake.cap_offers(new_offers(spark, data_dir)).select(
        "scrap_date", "queue_pos", "offer_id", "url", "n_new"
    )


ATTACH_PAGES_SQL = f"""
SELECT scrap_date, offer_id, url, date_added_raw,
    (SELECT max(fetch_id) FROM detail_pages p WHERE p.url = n.url AND html IS NOT NULL) AS fetch_id
FROM ({NEW_OFFERS_SQL}) n
"""


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's new offers with the fetch ID of their source detail page, for lineage tracking."""
    offers_with_pages = intake.attach_pages(
        new_offers(spark, data_dir), open_page_archive(spark, data_dir).fetches
    )
    return offers_with_pages.select(
        "scrap_date", "offer_id", "url", "date_added_raw", "fetch_id"
    )


MISSING_PAGES_SQL = f"""
SELECT *, if(n_failed = 0, 'never_fetched', 'fetch_failed') AS reason FROM (
    SELECT url, offer_id, min(scrap_date) AS first_day, max(scrap_date) AS last_day, count(*) AS n_days,
        (SELECT count(*) FROM detail_pages p WHERE p.url = n.url) AS n_failed
    FROM ({NEW_OFFERS_SQL}) n
    WHERE url NOT IN (SELECT url FROM detail_pages WHERE html IS NOT NULL) GROUP BY url, offer_id
)
"""


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs of new offers that have no detail page and should be retried."""
    return funnel.missing_pages(
        new_offers(spark, data_dir), open_page_archive(spark, data_dir).fetches
    )


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts at each pipeline stage, from raw listings to enriched offers."""
    return funnel.run_counts(
        _read_raw_listings(spark, data_dir),
        _read_recent_history(spark, data_dir),
        open_page_archive(spark, data_dir),
    )


INTAKE_COVERAGE_SQL = f"""
WITH lags AS (
    SELECT first_seen, (SELECT min(scrap_date) FROM offer_history h WHERE h.offer_id = l.offer_id) - first_seen AS lag
    FROM (SELECT offer_id, min(scrap_date) AS first_seen FROM {CARDS_SQL} GROUP BY ALL) l
)
SELECT first_seen, count(*) AS n_offers, count(*) FILTER (lag < 0) AS n_loaded_before,
    count(*) FILTER (lag >= 0) AS n_loaded, count(*) FILTER (lag IS NULL) AS n_never_loaded,
    avg(lag) FILTER (lag >= 0) AS avg_lag_days, (max(lag) FILTER (lag >= 0))::INTEGER AS max_lag_days
FROM lags GROUP BY ALL
"""


def intake_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many offers were loaded and their load lag in days, grouped by first-seen date."""
    return funnel.intake_coverage(
        _read_raw_listings(spark, data_dir),
        read_table(spark, data_dir, "offer_history"),
    )


OFFER_LIFECYCLE_SQL = f"""
WITH seen AS (
    SELECT offer_id, min(scrap_date) AS first_seen, max(scrap_date) AS last_seen FROM {CARDS_SQL} GROUP BY ALL
),
loaded AS (
    SELECT offer_id, (SELECT min(scrap_date) FROM offer_history h WHERE h.offer_id = c.offer_id) AS first_loaded,
        if(valid_until < scrap_date, NULL, valid_until) AS valid_until
    FROM {CURRENT_OFFERS_SQL} c
)
SELECT *, CASE
    WHEN first_seen IS NULL THEN 'not_seen' WHEN gone_on IS NULL THEN 'listed' WHEN valid_until IS NULL THEN 'gone'
    WHEN gone_on <= valid_until THEN 'withdrawn' WHEN last_seen > valid_until THEN 'overran' ELSE 'expired'
END AS status
FROM (
    SELECT offer_id, first_seen, last_seen,
        (SELECT min(scrap_date) FROM raw_listings WHERE scrap_date > last_seen) AS gone_on, first_loaded, valid_until
    FROM seen FULL JOIN loaded USING (offer_id)
)
"""


def offer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each offer's listing, load and removal dates and its status, such as withdrawn or expired."""
    lifecycle = funnel.offer_lifecycle(
        _read_raw_listings(spark, data_dir),
        read_table(spark, data_dir, "offer_history"),
    )
    return overwrite_table(lifecycle, scratch_folder(spark, "lifecycle"), "offers")


REPLAY_LOOKBACK_SQL = f"""
WITH RECURSIVE cards AS {FIRST_CARDS_SQL},
intakes AS (
    SELECT offer_id, 1 AS intake_no, min(scrap_date) AS scrap_date FROM cards GROUP BY offer_id
    UNION ALL
    SELECT c.offer_id, i.intake_no + 1, min(c.scrap_date)
    FROM intakes i JOIN cards c ON c.offer_id = i.offer_id AND c.scrap_date >= i.scrap_date + 46
    GROUP BY c.offer_id, i.intake_no
)
SELECT offer_id, intake_no, scrap_date, url FROM intakes JOIN cards USING (offer_id, scrap_date)
"""


def replay_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each offer's ingestion dates from the snapshots alone by replaying the 45-day lookback rule."""
    daily_offers = intake.dedup_by_offer(
        intake.extract_keyed_listings(_read_raw_listings(spark, data_dir))
    )
    return intake.replay_intakes(daily_offers.select("offer_id", "scrap_date", "url"))


_PRESENCE_SQL = f"""
days AS (
    SELECT scrap_date, lag(scrap_date) OVER w AS day_before, lead(scrap_date) OVER w AS day_after
    FROM (SELECT DISTINCT scrap_date FROM raw_listings) WINDOW w AS (ORDER BY scrap_date)
),
presence AS (
    SELECT *, lag(scrap_date) OVER w AS seen_before, lead(scrap_date) OVER w AS seen_after
    FROM (SELECT DISTINCT offer_id, scrap_date FROM {CARDS_SQL}) JOIN days USING (scrap_date)
    WINDOW w AS (PARTITION BY offer_id ORDER BY scrap_date)
)"""

LISTING_SPELLS_SQL = f"""
WITH {_PRESENCE_SQL}
SELECT offer_id, spell_no::INTEGER AS spell_no, min(scrap_date) AS first_day, max(scrap_date) AS last_day,
    count(*) AS n_days, bool_or(day_after IS NULL) AS still_listed
FROM (
    SELECT *, sum(if(seen_before = day_before, 0, 1)) OVER (PARTITION BY offer_id ORDER BY scrap_date) AS spell_no
    FROM presence
) GROUP BY ALL
"""


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's continuous listing periods and their durations."""
    return listings.listing_spells(_read_raw_listings(spark, data_dir))


LISTING_SURVIVAL_SQL = f"""
WITH spells AS (SELECT * FROM ({LISTING_SPELLS_SQL}) WHERE first_day > (SELECT min(scrap_date) FROM raw_listings)),
steps AS (
    SELECT n_days, (SELECT count(*) FROM spells o WHERE o.n_days - if(o.still_listed, 1, 0) >= s.n_days) AS n_at_risk,
        count(*) FILTER (NOT still_listed) AS n_ended
    FROM spells s GROUP BY n_days
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (ORDER BY n_days) AS share_surviving FROM steps WHERE n_at_risk > 0
"""


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve by days listed, treating active listings as right-censored."""
    return listings.listing_survival(_read_raw_listings(spark, data_dir))


LISTING_CHURN_SQL = f"""
WITH {_PRESENCE_SQL}
SELECT d.scrap_date, count(offer_id) AS n_listed, count(offer_id) FILTER (seen_before IS NULL) AS n_first,
    count(*) FILTER (seen_before = d.day_before) AS n_stayed,
    count(*) FILTER (seen_before < d.day_before) AS n_returned,
    (SELECT count(*) FROM presence g WHERE g.day_after = d.scrap_date
        AND g.seen_after IS DISTINCT FROM g.day_after) AS n_gone
FROM days d LEFT JOIN presence USING (scrap_date) GROUP BY d.scrap_date
"""


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, relisted and removed offers for each daily snapshot."""
    return listings.listing_churn(_read_raw_listings(spark, data_dir))


def approx_listed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct offer counts over rolling 1, 7 and 45-day windows from stored daily sketches."""
    raw = raw_zone(spark, table_path(data_dir, "raw_listings"))
    return listings.approx_listed_offers(
        summarize_days(raw, scratch_folder(spark, "sketches"))
    )


EMPLOYER_RESOLUTION_SQL = rf"""
WITH RECURSIVE sightings AS (
    SELECT DISTINCT regexp_replace(company_raw, '^[[:space:]\xA0]+|[[:space:]\xA0]+$', '', 'g') AS name, offer_id
    FROM {CARDS_SQL} WHERE name <> ''
),
names AS (
    SELECT name, count(*) AS n_offers,
        regexp_replace(lower(name), ' (sp\. z o\.o\.|s\.a\.|sa|sp\.k\.|gmbh|ltd\.)$', '') AS stem
    FROM sightings GROUP BY name
),
links AS (
    SELECT a.name, b.name AS other FROM names a JOIN names b USING (stem)
    UNION SELECT a.name, b.name FROM sightings a JOIN sightings b USING (offer_id)
),
reach AS (SELECT * FROM links UNION SELECT r.name, l.other FROM reach r JOIN links l ON l.name = r.other)
SELECT n.name AS company_name, first(o.name ORDER BY o.n_offers DESC, o.name) AS employer, n.n_offers,
    count(*) AS n_names
FROM names n JOIN reach r ON r.name = n.name JOIN names o ON o.name = r.other GROUP BY n.name, n.n_offers
"""


def employer_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employer's spelling variants and former names to its most frequent name."""
    return entities.employer_resolution(_read_raw_listings(spark, data_dir))

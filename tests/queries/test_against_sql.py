"""Check that every query expressible in SQL returns the same rows and column types as its reference SQL."""

from offerlake.queries import (
    intake,
    jobs,
    market,
    normalization,
    streams,
    technologies,
    upkeep,
    warehouse,
)
from tests.support.compare import assert_same_rows, run_sql, parametrize_queries

REFERENCE_SQL = {
    jobs.curate_offers: jobs.CURATED_OFFERS_SQL,
    jobs.create_history: jobs.CREATED_HISTORY_SQL,
    jobs.load_history: jobs.LOADED_HISTORY_SQL,
    jobs.migrate_history: jobs.MIGRATED_HISTORY_SQL,
    jobs.repair_history: jobs.REPAIRED_HISTORY_SQL,
    jobs.upsert_current_offers: jobs.UPSERTED_OFFERS_SQL,
    normalization.clean_id_and_company: normalization.CLEAN_ID_AND_COMPANY_SQL,
    normalization.expiry_date: normalization.EXPIRY_DATE_SQL,
    normalization.posted_date: normalization.POSTED_DATE_SQL,
    normalization.normalize_salary: normalization.NORMALIZE_SALARY_SQL,
    normalization.classify_work_terms: normalization.CLASSIFY_WORK_TERMS_SQL,
    normalization.classify_seniority: normalization.CLASSIFY_SENIORITY_SQL,
    normalization.location_city: normalization.LOCATION_CITY_SQL,
    normalization.location_region: normalization.LOCATION_REGION_SQL,
    normalization.classify_specialization: normalization.CLASSIFY_SPECIALIZATION_SQL,
    normalization.classify_by_rules: normalization.CLASSIFY_BY_RULES_SQL,
    normalization.lookup_technologies: normalization.LOOKUP_TECHNOLOGIES_SQL,
    normalization.skills_from_requirements: normalization.SKILLS_FROM_REQUIREMENTS_SQL,
    upkeep.unparsed_values: upkeep.UNPARSED_VALUES_SQL,
    upkeep.unmapped_specializations: upkeep.UNMAPPED_SPECIALIZATIONS_SQL,
    upkeep.wording_changes: upkeep.WORDING_CHANGES_SQL,
    upkeep.suggest_tech_aliases: upkeep.SUGGESTED_ALIASES_SQL,
    intake.dedup_listings: intake.DEDUP_LISTINGS_SQL,
    intake.new_offers: intake.NEW_OFFERS_SQL,
    intake.known_offer_ids: intake.KNOWN_OFFER_IDS_SQL,
    intake.fetch_queue: intake.FETCH_QUEUE_SQL,
    intake.attach_pages: intake.ATTACH_PAGES_SQL,
    intake.missing_pages: intake.MISSING_PAGES_SQL,
    intake.intake_coverage: intake.INTAKE_COVERAGE_SQL,
    intake.offer_lifecycle: intake.OFFER_LIFECYCLE_SQL,
    intake.replay_lookback: intake.REPLAY_LOOKBACK_SQL,
    intake.listing_spells: intake.LISTING_SPELLS_SQL,
    intake.listing_survival: intake.LISTING_SURVIVAL_SQL,
    intake.listing_churn: intake.LISTING_CHURN_SQL,
    intake.employer_resolution: intake.EMPLOYER_RESOLUTION_SQL,
    warehouse.history_stats: warehouse.HISTORY_STATS_SQL,
    warehouse.union_batches: warehouse.UNION_BATCHES_SQL,
    warehouse.reload_diff: warehouse.RELOAD_DIFF_SQL,
    warehouse.validate_history: warehouse.VALIDATE_HISTORY_SQL,
    warehouse.load_volume_alerts: warehouse.LOAD_VOLUME_ALERTS_SQL,
    warehouse.open_offers_daily: warehouse.OPEN_OFFERS_DAILY_SQL,
    warehouse.month_end_snapshots: warehouse.MONTH_END_SNAPSHOTS_SQL,
    warehouse.offer_versions: warehouse.OFFER_VERSIONS_SQL,
    market.salary_distribution: market.SALARY_DISTRIBUTION_SQL,
    market.offers_by_region: market.OFFERS_BY_REGION_SQL,
    market.offers_per_company: market.OFFERS_PER_COMPANY_SQL,
    market.posting_trend: market.POSTING_TREND_SQL,
    market.work_terms_trend: market.WORK_TERMS_TREND_SQL,
    market.company_profiles: market.COMPANY_PROFILES_SQL,
    market.dashboard_refresh: market.DASHBOARD_REFRESH_SQL,
    market.salary_by_city_technology: market.SALARY_BY_CITY_TECHNOLOGY_SQL,
    market.salary_report_from_enriched: market.SALARY_REPORT_FROM_ENRICHED_SQL,
    market.salary_benchmarks: market.SALARY_BENCHMARKS_SQL,
    market.repost_groups: market.REPOST_GROUPS_SQL,
    technologies.technology_demand: technologies.TECHNOLOGY_DEMAND_SQL,
    technologies.technology_trend: technologies.TECHNOLOGY_TREND_SQL,
    technologies.top_technologies: technologies.TOP_TECHNOLOGIES_SQL,
    technologies.technology_premium: technologies.TECHNOLOGY_PREMIUM_SQL,
    technologies.technology_pairs: technologies.TECHNOLOGY_PAIRS_SQL,
    technologies.technology_stacks: technologies.TECHNOLOGY_STACKS_SQL,
    technologies.technology_families: technologies.TECHNOLOGY_FAMILIES_SQL,
    streams.curate_on_arrival: jobs.CURATED_OFFERS_SQL,
    streams.stream_new_offers: streams.STREAM_NEW_OFFERS_SQL,
    streams.stream_listing_tracker: streams.STREAM_LISTING_TRACKER_SQL,
    streams.stream_fetch_health: streams.STREAM_FETCH_HEALTH_SQL,
    streams.stream_dashboard_counts: streams.STREAM_DASHBOARD_COUNTS_SQL,
}

# Queries that use a different execution plan when one side of a join is too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    normalization.lookup_technologies,
    normalization.skills_from_requirements,
    upkeep.suggest_tech_aliases,
    intake.new_offers,
    intake.employer_resolution,
    warehouse.validate_history,
    market.repost_groups,
    technologies.top_technologies,
    technologies.technology_premium,
    technologies.technology_pairs,
    technologies.technology_stacks,
    technologies.technology_families,
]


def column_types(result):
    return [
        (field.name, getattr(field.type, "value_type", None), field.type.id)
        for field in result.schema
    ]


def assert_matches_reference_sql(result, query, data_dir):
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert column_types(result) == column_types(expected)
    assert_same_rows(result, expected)
    assert result.num_rows > 0


@parametrize_queries(*REFERENCE_SQL)
def test_query_matches_reference_sql(result, query, data_dir):
    assert_matches_reference_sql(result, query, data_dir)


@parametrize_queries(*SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, odd_dir, query, nothing_is_small
):
    assert_matches_reference_sql(query(spark, odd_dir).toArrow(), query, odd_dir)

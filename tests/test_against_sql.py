"""Check that each job with a reference SQL query returns the same rows as that query."""

import pytest

from forecourt.learning import prices, prices_sql
from forecourt.plans import (
    baselines,
    baselines_sql,
    deduplication,
    deduplication_sql,
    delivery,
    delivery_sql,
    exports,
    exports_sql,
    feed,
    feed_sql,
    grading,
    grading_sql,
    history,
    history_sql,
    layouts,
    layouts_sql,
    markets,
    markets_sql,
    reports,
    reports_sql,
    updates,
    updates_sql,
)
from forecourt.streaming import (
    graded,
    graded_sql,
    ingest,
    ingest_sql,
    latest,
    latest_sql,
    regrade,
    regrade_sql,
    running,
    running_sql,
    users,
    users_sql,
)
from tests.helpers import assert_same_rows, records, run_sql

SQL_BY_JOB = {
    baselines.baseline_with_zeros: baselines_sql.BASELINE_WITH_ZEROS,
    baselines.clipped_baseline: baselines_sql.CLIPPED_BASELINE,
    baselines.complete_baseline: baselines_sql.COMPLETE_BASELINE,
    baselines.folded_name_baseline: baselines_sql.FOLDED_NAME_BASELINE,
    baselines.model_baseline: baselines_sql.MODEL_BASELINE,
    baselines.single_metric_baselines: baselines_sql.SINGLE_METRIC_BASELINES,
    deduplication.check_duplicates: deduplication_sql.CHECK_DUPLICATES,
    deduplication.deduplicate_ads: deduplication_sql.DEDUPLICATE_ADS,
    deduplication.dedup_reposted_cars: deduplication_sql.DEDUP_REPOSTED_CARS,
    deduplication.distinct_ad_rows: deduplication_sql.DISTINCT_AD_ROWS,
    deduplication.same_car_clusters: deduplication_sql.SAME_CAR_CLUSTERS,
    delivery.insights_search_index: delivery_sql.INSIGHTS_SEARCH_INDEX,
    delivery.mail_digests: delivery_sql.MAIL_DIGESTS,
    delivery.saved_search_reach: delivery_sql.SAVED_SEARCH_REACH,
    delivery.top_deals_per_model: delivery_sql.TOP_DEALS_PER_MODEL,
    exports.days_on_market: exports_sql.DAYS_ON_MARKET,
    exports.export_changes: exports_sql.EXPORT_CHANGES,
    exports.export_rejects: exports_sql.EXPORT_REJECTS,
    exports.unload_and_format_run: exports_sql.UNLOAD_AND_FORMAT_RUN,
    exports.unload_insights_csv: exports_sql.UNLOAD_INSIGHTS_CSV,
    feed.feed_cleaning_report: feed_sql.FEED_CLEANING_REPORT,
    feed.feed_reconciliation: feed_sql.FEED_RECONCILIATION,
    feed.feed_rejects: feed_sql.FEED_REJECTS,
    feed.feed_schema_inference: feed_sql.FEED_SCHEMA_INFERENCE,
    feed.load_files_all_or_nothing: feed_sql.LOAD_FILES_ALL_OR_NOTHING,
    graded.stream_live_insights: graded_sql.STREAM_LIVE_INSIGHTS,
    graded.stream_search_alerts: graded_sql.STREAM_SEARCH_ALERTS,
    grading.ad_scores: grading_sql.AD_SCORES,
    grading.ad_scores_guarded: grading_sql.AD_SCORES_GUARDED,
    grading.ad_scores_zero_as_value: grading_sql.AD_SCORES_ZERO_AS_VALUE,
    grading.deal_insights: grading_sql.DEAL_INSIGHTS,
    grading.insights_preview: grading_sql.INSIGHTS_PREVIEW,
    history.ad_price_history: history_sql.AD_PRICE_HISTORY,
    history.ad_version_numbers: history_sql.AD_VERSION_NUMBERS,
    history.dedup_fill_unknowns: history_sql.DEDUP_FILL_UNKNOWNS,
    history.latest_date_conflicts: history_sql.LATEST_DATE_CONFLICTS,
    history.mileage_rollbacks: history_sql.MILEAGE_ROLLBACKS,
    ingest.stream_feed_ingest: ingest_sql.STREAM_FEED_INGEST,
    latest.stream_first_seen_ads: latest_sql.STREAM_FIRST_SEEN_ADS,
    latest.stream_insights_store: latest_sql.STREAM_INSIGHTS_STORE,
    latest.stream_latest_ads: latest_sql.STREAM_LATEST_ADS,
    layouts.ads_by_date_folders: layouts_sql.ADS_BY_DATE_FOLDERS,
    layouts.colocated_ad_tables: layouts_sql.COLOCATED_AD_TABLES,
    markets.comparable_ads_price: markets_sql.COMPARABLE_ADS_PRICE,
    markets.fallback_baseline_deals: markets_sql.FALLBACK_BASELINE_DEALS,
    markets.leave_one_out_deals: markets_sql.LEAVE_ONE_OUT_DEALS,
    markets.median_baseline_deals: markets_sql.MEDIAN_BASELINE_DEALS,
    markets.monthly_insights_backfill: markets_sql.MONTHLY_INSIGHTS_BACKFILL,
    markets.trailing_baseline_deals: markets_sql.TRAILING_BASELINE_DEALS,
    prices.depreciation_by_model: prices_sql.DEPRECIATION_BY_MODEL,
    regrade.stream_regrade_notifications: regrade_sql.STREAM_REGRADE_NOTIFICATIONS,
    reports.deal_mix_rollup: reports_sql.DEAL_MIX_ROLLUP,
    reports.fragile_grades: reports_sql.FRAGILE_GRADES,
    reports.grade_coverage: reports_sql.GRADE_COVERAGE,
    reports.make_price_index: reports_sql.MAKE_PRICE_INDEX,
    reports.missing_value_profile: reports_sql.MISSING_VALUE_PROFILE,
    reports.regional_price_levels: reports_sql.REGIONAL_PRICE_LEVELS,
    reports.scoring_policy_comparison: reports_sql.SCORING_POLICY_COMPARISON,
    reports.threshold_sweep: reports_sql.THRESHOLD_SWEEP,
    running.stream_daily_duplicate_audit: running_sql.STREAM_DAILY_DUPLICATE_AUDIT,
    running.stream_running_baseline: running_sql.STREAM_RUNNING_BASELINE,
    updates.baseline_incremental: updates_sql.BASELINE_INCREMENTAL,
    updates.merge_ad_updates: updates_sql.MERGE_AD_UPDATES,
    updates.price_drop_notices: updates_sql.PRICE_DROP_NOTICES,
    updates.regrade_after_updates: updates_sql.REGRADE_AFTER_UPDATES,
    users.exports_to_users_run: users_sql.EXPORTS_TO_USERS_RUN,
}


@pytest.fixture(scope="module")
def results(run_ahead, datasets):
    return run_ahead(lambda job, tables: records(job(*datasets[tables])))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(request, results, datasets, job, tables):
    expected = run_sql(datasets[tables].dir, SQL_BY_JOB[job])
    assert_same_rows(results[request.node.name].result(), expected)

"""Registry of the jobs exposed by the CLI, grouped by category."""

from forecourt.learning import completion, prices, titles, years
from forecourt.plans import (
    baselines,
    deduplication,
    delivery,
    estimates,
    exports,
    feed,
    grading,
    history,
    layouts,
    markets,
    reports,
    runs,
    updates,
)
from forecourt.streaming import graded, ingest, latest, regrade, running, users

JOBS = {
    "From files": (
        runs.run_feed_to_insights,
        runs.run_inferred_schema,
        ingest.load_feed,
        exports.format_export,
    ),
    "Checking the feed": (
        feed.feed_rejects,
        feed.load_files_all_or_nothing,
        feed.feed_reconciliation,
        feed.feed_schema_inference,
        feed.feed_cleaning_report,
    ),
    "Deduplication": (
        deduplication.deduplicate_ads,
        deduplication.check_duplicates,
        deduplication.dedup_any_version,
        deduplication.distinct_ad_rows,
        deduplication.dedup_reposted_cars,
        deduplication.same_car_clusters,
        history.ad_version_numbers,
        history.latest_date_conflicts,
        history.dedup_fill_unknowns,
        history.ad_price_history,
        history.mileage_rollbacks,
        estimates.approx_duplicate_audit,
        estimates.frequent_ad_ids,
    ),
    "Baselines": (
        baselines.model_baseline,
        baselines.single_metric_baselines,
        baselines.baseline_with_zeros,
        baselines.complete_baseline,
        baselines.folded_name_baseline,
        baselines.clipped_baseline,
        estimates.approx_model_quantiles,
    ),
    "Grading": (
        grading.deal_insights,
        grading.insights_preview,
        grading.ad_scores,
        grading.ad_scores_guarded,
        grading.ad_scores_zero_as_value,
        markets.monthly_insights_backfill,
        markets.trailing_baseline_deals,
        markets.fallback_baseline_deals,
        markets.median_baseline_deals,
        markets.leave_one_out_deals,
        markets.comparable_ads_price,
    ),
    "Reports": (
        reports.missing_value_profile,
        reports.scoring_policy_comparison,
        reports.threshold_sweep,
        reports.grade_coverage,
        reports.deal_mix_rollup,
        reports.fragile_grades,
        reports.make_price_index,
        reports.regional_price_levels,
    ),
    "Stored tables and updates": (
        layouts.ads_by_date_folders,
        layouts.colocated_ad_tables,
        updates.merge_ad_updates,
        updates.baseline_incremental,
        updates.regrade_after_updates,
        updates.price_drop_notices,
    ),
    "Exports and delivery": (
        exports.unload_insights_csv,
        exports.unload_and_format_run,
        exports.insights_sample_json,
        exports.export_rejects,
        exports.export_changes,
        exports.days_on_market,
        users.exports_to_users_run,
        delivery.publish_insight_messages,
        delivery.top_deals_per_model,
        delivery.mail_digests,
        delivery.saved_search_reach,
        delivery.insights_search_index,
        delivery.post_request_bodies,
    ),
    "Streams": (
        ingest.stream_feed_ingest,
        latest.stream_first_seen_ads,
        latest.stream_latest_ads,
        latest.stream_insights_store,
        graded.stream_live_insights,
        graded.stream_insight_outbox,
        graded.stream_search_alerts,
        running.stream_running_baseline,
        running.stream_daily_duplicate_audit,
        regrade.stream_regrade_notifications,
    ),
    "Learning": (
        prices.depreciation_by_model,
        prices.fair_price_estimates,
        prices.suspicious_bargains,
        years.estimate_unknown_year,
        titles.model_from_title,
        completion.completed_deal_insights,
    ),
}

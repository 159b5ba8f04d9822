"""Registry of all jobs, grouped by subject. Used by both the CLI and the tests."""

from collections.abc import Callable

from casework.plans.addresses import cache, cleaning, resolution, sites
from casework.plans.ingestion import loads, page_loads, scans
from casework.plans.matching import counts, episodes, pairs
from casework.plans.models import (
    forecast,
    linking,
    lookup_failure,
    segments,
    validation,
)
from casework.plans.quality import (
    deliveries,
    downloads,
    incidents,
    integrity,
    sketches,
    statuses,
)
from casework.plans.reports import (
    accounts,
    attribution,
    breakdowns,
    closures,
    delays,
    flow,
    history,
    publish,
    samples,
    summary,
)
from casework.plans.runs import download, end_to_end, preview
from casework.streaming import backlog, lookups, matching
from casework.streaming import loads as stream_loads

JOB_GROUPS: dict[str, list[Callable]] = {
    "whole runs": [
        end_to_end.full_rebuild,
        end_to_end.incremental_run,
        end_to_end.rebuild_from_pages,
        download.resumable_download,
        preview.stage_row_counts,
    ],
    "ingestion": [
        loads.load_requests,
        loads.load_violations,
        loads.upsert_requests,
        page_loads.load_request_pages,
        page_loads.load_violation_pages,
        page_loads.decode_request_pages,
        page_loads.decode_violation_pages,
        scans.scan_requests,
        scans.scan_violations,
        scans.ordered_page,
        scans.event_times,
    ],
    "addresses": [
        cache.pending_addresses,
        cache.pending_batch,
        cache.lookup_urls,
        cache.lookup_addresses,
        cache.refresh_address_cache,
        cache.upsert_address_cache,
        cache.retry_failed_lookups,
        resolution.lookup_outcomes,
        resolution.attach_account,
        resolution.requests_per_address,
        resolution.ambiguous_lookups,
        resolution.cache_drift,
        cleaning.normalize_addresses,
        cleaning.normalization_gain,
        cleaning.fuzzy_address_match,
        cleaning.account_format_misses,
        sites.property_clusters,
        sites.cluster_violation_counts,
    ],
    "matching": [
        counts.violation_counts,
        counts.upsert_violation_counts,
        counts.late_violation_recount,
        counts.violation_counts_by_horizon,
        pairs.validated_requests,
        pairs.later_violations,
        pairs.first_later_violation,
        pairs.violation_prior_requests,
        pairs.match_one_to_one,
        pairs.matching_rule_comparison,
        pairs.match_pairs_by_month,
        pairs.violation_prefilter,
        episodes.repeat_request_episodes,
    ],
    "reports": [
        summary.request_summary,
        summary.report_text,
        breakdowns.monthly_summary,
        breakdowns.agency_year_summary,
        breakdowns.service_zip_summary,
        breakdowns.rolling_daily_rates,
        breakdowns.open_backlog_aging,
        breakdowns.match_funnel,
        history.report_history,
        history.year_end_followup,
        delays.delay_percentiles,
        delays.approx_delay_quantiles,
        delays.time_to_violation_curve,
        attribution.validation_above_chance,
        attribution.violation_code_summary,
        closures.closure_times,
        closures.premature_closures,
        flow.daily_case_flow,
        accounts.account_profile,
        accounts.top_accounts_by_month,
        samples.sampled_validation_rate,
        samples.audit_sample,
        publish.publish_request_outcomes,
    ],
    "quality": [
        deliveries.feed_validation,
        deliveries.feed_lateness,
        deliveries.reconcile_requests,
        deliveries.reconcile_violations,
        deliveries.violation_conflicts,
        statuses.request_status_history,
        deliveries.text_order_audit,
        downloads.page_failures,
        downloads.download_audit,
        downloads.violation_download_audit,
        downloads.page_schema_drift,
        incidents.lookup_outages,
        incidents.request_surges,
        integrity.stored_table_checks,
        sketches.approx_distinct_addresses,
        sketches.frequent_addresses,
    ],
    "models": [
        validation.predict_validation,
        lookup_failure.predict_lookup_failure,
        forecast.forecast_daily_requests,
        segments.segment_accounts,
        linking.link_unresolved_addresses,
    ],
    "scoring with saved models": [
        validation.rank_open_requests,
        lookup_failure.screen_pending_addresses,
    ],
    "streams": [
        stream_loads.stream_load_requests,
        stream_loads.stream_violation_pages,
        stream_loads.stream_daily_volume,
        lookups.stream_address_cache,
        lookups.stream_lookup_health,
        matching.stream_violation_counts,
        matching.stream_request_summary,
        matching.stream_prompt_validation,
        backlog.stream_open_backlog,
    ],
}

JOBS = [job for jobs in JOB_GROUPS.values() for job in jobs]

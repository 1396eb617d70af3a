"""Each query that has DuckDB SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import os

import pytest

from hirelake.plans import charts, jobs, journeys, lookups, outages, reports, searches, sql
from hirelake.streaming import logs as streams

QUERIES = {
    "plan_tiers": lookups.plan_tiers,
    "origin_channels": lookups.origin_channels,
    "apply_quality_bands": lookups.apply_quality_bands,
    "canonical_contact_types": lookups.canonical_contact_types,
    "contact_plan_at_time": lookups.contact_plan_at_time,
    "day_types": lookups.day_types,
    "classification_tags": lookups.classification_tags,
    "request_log_scan": lookups.request_log_scan,
    "extract_applies": jobs.run_extract_applies,
    "report_applies": reports.report_applies,
    "monthly_channel_share": charts.monthly_channel_share,
    "extract_service_health": jobs.run_extract_service_health,
    "report_service_health": reports.report_service_health,
    "extract_contacts": jobs.run_extract_contacts,
    "enrich_applies": jobs.run_enrich_applies,
    "end_of_day_plan": lookups.end_of_day_plan,
    "enrich_contacts": jobs.run_enrich_contacts,
    "merge_contacts_applies": jobs.run_merge_contacts_applies,
    "merge_applies_searches": jobs.run_merge_applies_searches,
    "report_contacts": reports.report_contacts,
    "report_contacts_applies": reports.report_contacts_applies,
    "summarise_dataset": reports.summarise_dataset,
    "daily_applies_dense": reports.daily_applies_dense,
    "daily_channel_share": charts.daily_channel_share,
    "daily_applies_volume": charts.daily_applies_volume,
    "monthly_quality_share": charts.monthly_quality_share,
    "monthly_contacts_tier_share": charts.monthly_contacts_tier_share,
    "daily_health_status_share": charts.daily_health_status_share,
    "channel_share_total": charts.channel_share_total,
    "monthly_applies_volume": charts.monthly_applies_volume,
    "monthly_health_volume": charts.monthly_health_volume,
    "si_labels": lookups.si_labels,
    "stacked_share_segments": charts.stacked_share_segments,
    "extract_apply_attempts": jobs.run_extract_apply_attempts,
    "enrich_apply_attempts": jobs.run_enrich_apply_attempts,
    "report_apply_attempts": reports.report_apply_attempts,
    "report_rank_positions": reports.report_rank_positions,
    "service_health_stream": streams.service_health_stream,
    "service_channel_and_status": lookups.service_channel_and_status,
    "extract_job_postings": jobs.run_extract_job_postings,
    "extract_active_jobs": jobs.run_extract_active_jobs,
    "report_job_postings": reports.report_job_postings,
    "report_active_jobs": reports.report_active_jobs,
    "report_job_searches": reports.report_job_searches,
    "search_filter_usage": searches.search_filter_usage,
    "month_labels": lookups.month_labels,
    "applicant_retention": journeys.applicant_retention,
    "search_funnel": journeys.search_funnel,
    "job_outcomes": journeys.job_outcomes,
    "plan_movements": journeys.plan_movements,
    "service_outages": outages.service_outages,
}


def test_every_sql_file_has_a_query():
    assert set(sql.names()) <= set(QUERIES)

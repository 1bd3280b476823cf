"""Each job against its reference SQL, run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

import inspect

from adpulse.plans import delivery, history, quality, refresh, reports, staging, steps
from tests.compare import assert_same, duck

CASES = {
    "clean_ad_logs": (staging.clean_ad_logs, staging.CLEAN_AD_LOGS_SQL),
    "staged_ad_logs": (staging.staged_ad_logs, staging.STAGED_AD_LOGS_SQL),
    "campaign_metrics": (staging.campaign_metrics, staging.CAMPAIGN_METRICS_SQL),
    "enriched_ad_logs": (staging.enriched_ad_logs, staging.ENRICHED_AD_LOGS_SQL),
    "segment_metrics": (staging.segment_metrics, staging.SEGMENT_METRICS_SQL),
    "drop_redelivered_rows": (delivery.drop_redelivered_rows, delivery.DROP_REDELIVERED_ROWS_SQL),
    "latest_ad_lines": (delivery.latest_ad_lines, delivery.LATEST_AD_LINES_SQL),
    "upsert_staging": (delivery.upsert_staging, delivery.UPSERT_STAGING_SQL),
    "daily_campaign_metrics": (delivery.daily_campaign_metrics, delivery.DAILY_CAMPAIGN_METRICS_SQL),
    "restatement_deltas": (delivery.restatement_deltas, delivery.RESTATEMENT_DELTAS_SQL),
    "export_reconciliation": (delivery.export_reconciliation, delivery.EXPORT_RECONCILIATION_SQL),
    "late_delivery_report": (delivery.late_delivery_report, delivery.LATE_DELIVERY_REPORT_SQL),
    "orphan_campaign_refs": (delivery.orphan_campaign_refs, delivery.ORPHAN_CAMPAIGN_REFS_SQL),
    "unknown_interest_codes": (delivery.unknown_interest_codes, delivery.UNKNOWN_INTEREST_CODES_SQL),
    "fb_campaign_conflicts": (delivery.fb_campaign_conflicts, delivery.FB_CAMPAIGN_CONFLICTS_SQL),
    "ad_id_campaign_conflicts": (delivery.ad_id_campaign_conflicts, delivery.AD_ID_CAMPAIGN_CONFLICTS_SQL),
    "campaign_rolling_7day": (reports.campaign_rolling_7day, reports.CAMPAIGN_ROLLING_7DAY_SQL),
    "campaign_day_over_day": (reports.campaign_day_over_day, reports.CAMPAIGN_DAY_OVER_DAY_SQL),
    "segment_cube": (reports.segment_cube, reports.SEGMENT_CUBE_SQL),
    "interest_category_rollup": (reports.interest_category_rollup, reports.INTEREST_CATEGORY_ROLLUP_SQL),
    "budget_pacing": (reports.budget_pacing, reports.BUDGET_PACING_SQL),
    "top_campaigns_by_spend": (reports.top_campaigns_by_spend, reports.TOP_CAMPAIGNS_BY_SPEND_SQL),
    "top_segments_per_campaign": (reports.top_segments_per_campaign, reports.TOP_SEGMENTS_PER_CAMPAIGN_SQL),
    "campaign_funnel": (reports.campaign_funnel, reports.CAMPAIGN_FUNNEL_SQL),
    "campaign_ctr_trend": (reports.campaign_ctr_trend, reports.CAMPAIGN_CTR_TREND_SQL),
    "exact_cpc_median": (reports.exact_cpc_median, reports.EXACT_CPC_MEDIAN_SQL),
    "heavy_hitter_interests": (reports.heavy_hitter_interests, reports.HEAVY_HITTER_INTERESTS_SQL),
    "smoothed_ctr": (reports.smoothed_ctr, reports.SMOOTHED_CTR_SQL),
    "conversion_rate_intervals": (reports.conversion_rate_intervals, reports.CONVERSION_RATE_INTERVALS_SQL),
    "ctr_outlier_ads": (reports.ctr_outlier_ads, reports.CTR_OUTLIER_ADS_SQL),
    "spend_concentration": (reports.spend_concentration, reports.SPEND_CONCENTRATION_SQL),
    "measure_anomalies": (reports.measure_anomalies, reports.MEASURE_ANOMALIES_SQL),
    "campaign_flight_violations": (reports.campaign_flight_violations, reports.CAMPAIGN_FLIGHT_VIOLATIONS_SQL),
    "audience_efficiency": (reports.audience_efficiency, reports.AUDIENCE_EFFICIENCY_SQL),
    "interest_affinity": (reports.interest_affinity, reports.INTEREST_AFFINITY_SQL),
    "campaign_lifetime_summary": (reports.campaign_lifetime_summary, reports.CAMPAIGN_LIFETIME_SUMMARY_SQL),
    "segment_metrics_daily": (reports.segment_metrics_daily, reports.SEGMENT_METRICS_DAILY_SQL),
    "backfill_daily_partitions": (history.backfill_daily_partitions, history.BACKFILL_DAILY_PARTITIONS_SQL),
    "campaign_metrics_as_of": (history.campaign_metrics_as_of, history.CAMPAIGN_METRICS_AS_OF_SQL),
    "campaign_metrics_history": (history.campaign_metrics_history, history.CAMPAIGN_METRICS_HISTORY_SQL),
    "incremental_export_load": (history.incremental_export_load, history.INCREMENTAL_EXPORT_LOAD_SQL),
}

CASES.update(
    {
        "staging_gate": (quality.staging_gate, quality.STAGING_GATE_SQL),
        "contract_gate": (quality.contract_gate, quality.CONTRACT_GATE_SQL),
        "null_failures": (quality.null_failures, quality.NULL_FAILURES_SQL),
        "duplicate_ad_ids": (quality.duplicate_ad_ids, quality.DUPLICATE_AD_IDS_SQL),
        "rejected_gender_values": (quality.rejected_gender_values, quality.REJECTED_GENDER_VALUES_SQL),
        "negative_measure_rows": (quality.negative_measure_rows, quality.NEGATIVE_MEASURE_ROWS_SQL),
        "duplicate_id_groups": (quality.duplicate_id_groups, quality.DUPLICATE_ID_GROUPS_SQL),
        "column_profile": (quality.column_profile, quality.COLUMN_PROFILE_SQL),
        "quarantine_rejected_rows": (quality.quarantine_rejected_rows, quality.QUARANTINE_REJECTED_ROWS_SQL),
        "gated_refresh": (refresh.gated_refresh, refresh.GATED_REFRESH_SQL),
    }
)
# Every single-step job that carries reference SQL.
CASES.update(
    {
        f"step_{name}": (fn, getattr(steps, name.upper() + "_SQL"))
        for name, fn in inspect.getmembers(steps, inspect.isfunction)
        if fn.__module__ == steps.__name__ and hasattr(steps, name.upper() + "_SQL")
    }
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request):
    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, source, name):
    path, con = source
    job, sql = CASES[name]
    assert_same(job(spark, path), con, sql)

"""Plan shapes: narrow steps stay in one stage, filters reach the scan, checks share a scan."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from adpulse.operators import quality as q
from adpulse.operators import rollups
from adpulse.operators.cleaning import clean_ad_logs
from adpulse.sources.tables import AdTables


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_and_projections_do_not_shuffle(spark, sf001):
    logs = AdTables(spark, sf001).ad_logs
    for df in (clean_ad_logs(logs), rollups.staged_logs(clean_ad_logs(logs)), rollups.enriched_logs(clean_ad_logs(logs))):
        p = plan(df)
        assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p


def test_negative_filter_reaches_the_scan(spark, sf001):
    df = clean_ad_logs(AdTables(spark, sf001).ad_logs)
    p = plan(df)
    assert "Or(IsNull(impressions),GreaterThanOrEqual(impressions,0))" in p
    assert "IsNotNull(approved_conversion)" in p


def test_campaign_rollup_prunes_delivery_columns(spark, sf001):
    df = rollups.campaign_metrics(rollups.staged_logs(clean_ad_logs(AdTables(spark, sf001).ad_logs)))
    p = plan(df)
    read = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert read and all("received_at" not in line for line in read)


def test_row_checks_share_one_scan(spark, sf001):
    df = clean_ad_logs(AdTables(spark, sf001).ad_logs)
    row_checks = [c for c in q.CONTRACT_CHECKS if c.kind == "row"]
    agg = df.agg(*[F.count_if(c.failing_row(df)).alias(f"c{i}") for i, c in enumerate(row_checks)])
    scans = [line for line in plan(agg).splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1


def test_latest_version_sorts_and_shuffles_once(spark, sf001):
    from adpulse.operators.versions import latest_versions

    p = plan(latest_versions(AdTables(spark, sf001).ad_logs))
    assert len(re.findall(r"^\(\d+\) Sort\b", p, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange\b", p, re.M)) == 1
    assert "Window" not in p

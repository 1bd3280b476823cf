"""Delivery gaps, re-deliveries, the report's data model and user-defined checks on small tables and against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from adpulse.operators import quality as q
from adpulse.plans import delivery, quality, star
from adpulse.schema import DELIVERED_SCHEMA
from tests.compare import assert_same, duck
from tests.test_edges import ad

CASES = {
    "delivery_gaps": (delivery.delivery_gaps, delivery.DELIVERY_GAPS_SQL),
    "redelivery_report": (delivery.redelivery_report, delivery.REDELIVERY_REPORT_SQL),
    "report_star": (star.report_star, star.REPORT_STAR_SQL),
    "custom_check_failures": (quality.custom_check_failures, quality.CUSTOM_CHECK_FAILURES_SQL),
}


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def logs(spark, rows):
    return spark.createDataFrame(rows, DELIVERED_SCHEMA)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_reports_match_reference_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, source), duck(source), sql)


def test_gaps_of_open_ended_undelivered_and_ended_campaigns(spark):
    ad_logs = logs(spark, [ad(camp=c, report_date=day(d)) for c, d in ((1, 2), (1, 2), (1, 5), (9, 1), (9, 8), (None, 4))])
    manifest = spark.createDataFrame([(1, day(3)), (2, day(3)), (3, day(7))], "export_id long, report_date date")
    flights = [(1, day(1), None), (2, day(6), day(30)), (3, day(9), None), (4, day(5), day(2)), (5, dt.date(2025, 1, 1), day(1))]
    campaigns = spark.createDataFrame(flights, "xyz_campaign_id long, start_date date, end_date date")
    found = sorted((r[0], r[1].day, r[2].day, r[3], r[4]) for r in delivery.missing_days(ad_logs, manifest, campaigns).collect())
    assert found == [(1, 1, 1, 1, 0), (1, 3, 4, 2, 1), (1, 6, 8, 3, 1), (2, 6, 8, 3, 1), (5, 1, 1, 1, 0)]
    assert delivery.missing_days(ad_logs.limit(0), manifest, campaigns).collect() == []


def test_star_rejects_repeated_keys_and_lost_facts(spark):
    lines = logs(spark, [ad(ad_id=1, camp=1), ad(ad_id=2, camp=None, gender=None, age=None), ad(ad_id=3, camp=5)]).withColumn("interest", q.F.lit("NA"))
    day_one = dt.datetime(2026, 1, 1)
    campaigns = spark.createDataFrame([(1, "A", " n ", "o", day_one), (1, "B", "m", "o", dt.datetime(2026, 2, 1))], "xyz_campaign_id long, advertiser string, campaign_name string, objective string, updated_at timestamp")
    taxonomy = spark.createDataFrame([(15, "x", "y")], "interest long, interest_name string, category string")
    built = star.build_star(lines, campaigns, taxonomy)
    star.check_star(built)
    found = {r.ad_id: (r.advertiser, r.campaign_name, r.gender, r.age) for r in star.looked_up(built).collect()}
    assert found == {1: ("B", "m", "Male", "30-34"), 2: (None, None, "Other", None), 3: (None, None, "Male", "30-34")}
    with pytest.raises(ValueError, match="repeated"):
        star.check_star({**built, "interest": built["interest"].union(built["interest"])})
    with pytest.raises(ValueError, match="no row"):
        star.check_star({**built, "campaign": built["campaign"].where("campaign_key <> 'unknown'")})


def test_any_condition_returns_its_rows(spark):
    df = spark.createDataFrame([(1, None, "kept"), (2, 5, "kept"), (2, 5, "kept"), (3, -1, "kept")], "id long, v long, check_name string")
    checks = [("odd", "id % 2 = 1"), ("low", q.F.col("v") < 0), ("odd", "v > 4")]
    assert sorted(map(tuple, q.failing_rows(df, checks).collect())) == [("low", 3, -1), ("odd", 1, None), ("odd", 2, 5), ("odd", 2, 5), ("odd", 3, -1)]
    assert q.failing_rows(df, []).collect() == []

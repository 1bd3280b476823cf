"""Streaming jobs on small landed files built here: late rows, closed days, restarts and alerts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from adpulse.schema import DELIVERED_SCHEMA
from adpulse.sources.store import TableStore
from adpulse.streaming import jobs
from tests.test_edges import ad

UTC = dt.timezone.utc


def land(spark, folder: str, name: str, rows, order: int) -> None:
    """Write one landing file whose modification time follows ``order``."""
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, DELIVERED_SCHEMA).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + order * 10
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_daily_spend_routes_late_rows_and_closes_days_once(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    d1 = dt.date(2026, 1, 1)
    on_time = dt.datetime(2026, 1, 2, 3, tzinfo=UTC)
    late = dt.datetime(2026, 1, 9, 0, 0, tzinfo=UTC)  # exactly report day + 8 days: late
    land(spark, landing, "a", [ad(ad_id=1, spent=2.5, report_date=d1, received_at=on_time)] * 2, 0)
    st = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    run(jobs.daily_spend(jobs.read_stream(spark, landing + "/*", 1), st, ck))
    assert not st.batches("stream_daily_spend_closed") or st.read_batches("stream_daily_spend_closed").count() == 0
    land(spark, landing, "b", [ad(ad_id=2, spent=1.0, report_date=d1, received_at=late), ad(ad_id=3, clicks=-1, report_date=d1, received_at=late)], 1)
    run(jobs.daily_spend(jobs.read_stream(spark, landing + "/*", 1), st, ck))
    run(jobs.daily_spend(jobs.read_stream(spark, landing + "/*", 1), st, ck))  # nothing new: no change
    row = jobs.daily_spend_rows(st).collect()
    assert len(row) == 1 and (row[0].rows, row[0].spent, row[0].late_rows) == (2, 5.0, 1)
    assert [r.ad_id for r in st.read_batches("stream_daily_spend_late").collect()] == [2]
    closed = st.read_batches("stream_daily_spend_closed").collect()
    assert [r.report_date for r in closed] == [d1]


def test_spend_alert_fires_once_at_the_crossing_instant(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.date(2026, 1, 1)
    t1 = dt.datetime(2026, 1, 2, 1, tzinfo=UTC)
    t2 = dt.datetime(2026, 1, 2, 2, tzinfo=UTC)
    t3 = dt.datetime(2026, 1, 3, 2, tzinfo=UTC)
    land(spark, landing, "a", [ad(ad_id=1, camp=10, spent=40.0, report_date=day, received_at=t1)], 0)
    # Two rows at the same instant are added together and cross the budget of 100 together.
    land(spark, landing, "b", [ad(ad_id=2, camp=10, spent=35.0, report_date=day, received_at=t2),
                               ad(ad_id=3, camp=10, spent=35.0, report_date=day, received_at=t2)], 1)
    land(spark, landing, "c", [ad(ad_id=4, camp=10, spent=5.0, report_date=day, received_at=t3),
                               ad(ad_id=5, camp=99, spent=500.0, report_date=day, received_at=t3)], 2)
    campaigns = spark.createDataFrame([(10, 100.0), (11, None)], "xyz_campaign_id long, daily_budget double")
    st = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    run(jobs.spend_alerts(jobs.read_stream(spark, landing + "/*", 1), campaigns, st, ck))
    alerts = jobs.spend_alert_rows(st).collect()
    assert len(alerts) == 1
    a = alerts[0]
    assert a.xyz_campaign_id == 10 and a.spent_at_crossing == 110.0 and a.final_spent == 115.0
    assert a.crossed_at.replace(tzinfo=None) == t2.replace(tzinfo=None)


def test_spend_alert_is_written_once_across_restarts(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.date(2026, 1, 1)
    campaigns = spark.createDataFrame([(10, 100.0)], "xyz_campaign_id long, daily_budget double")
    st = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    for i, spent in enumerate([60.0, 60.0, 7.0]):
        received = dt.datetime(2026, 1, 2 + i, tzinfo=UTC)
        land(spark, landing, str(i), [ad(ad_id=i, camp=10, spent=spent, report_date=day, received_at=received)], i)
        run(jobs.spend_alerts(jobs.read_stream(spark, landing + "/*", 1), campaigns, st, ck))
        assert [b.rows for b in st.batches("stream_spend_alerts")] == [0, 1, 0][: i + 1]
    alert = jobs.spend_alert_rows(st).collect()
    assert [(a.spent_at_crossing, a.final_spent) for a in alert] == [(120.0, 127.0)]


def test_upserts_keep_the_latest_version_when_several_tasks_share_a_day(spark, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 2)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, later = (dt.datetime(2026, 1, d, tzinfo=UTC) for d in (2, 5))
    land(spark, landing, "a", [ad(ad_id=i, clicks=1, received_at=first) for i in range(9)], 0)
    land(spark, landing, "b", [ad(ad_id=i, clicks=2, received_at=later) for i in (3, 4)] + [ad(ad_id=5, clicks=-1, received_at=later)], 1)
    st = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    run(jobs.upsert_latest(jobs.read_stream(spark, landing + "/*", 1), st, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"))
    got = {r.ad_id: r.clicks for r in st.read("stream_upsert_latest").collect()}
    assert st.read("stream_upsert_latest").count() == 9 and got == {i: 2 if i in (3, 4) else 1 for i in range(9)}


def test_dedup_stream_keeps_each_distinct_row_once(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2026, 1, 2, 1, tzinfo=UTC)
    land(spark, landing, "a", [ad(ad_id=1, received_at=t)] * 3 + [ad(ad_id=1, clicks=5, received_at=t)], 0)
    land(spark, landing, "b", [ad(ad_id=1, received_at=t), ad(ad_id=2, received_at=t + dt.timedelta(hours=30))], 1)
    st = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    run(jobs.dedup_rows(jobs.read_stream(spark, landing + "/*", 1), st, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"))
    out = st.read("stream_dedup_ad_lines")
    assert out.count() == 3 and out.where(F.col("ad_id") == 1).count() == 2

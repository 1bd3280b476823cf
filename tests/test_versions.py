"""Latest versions, merged staging and restatements on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from adpulse.operators import versions as v
from adpulse.plans.delivery import StagingMerge
from adpulse.schema import DELIVERED_SCHEMA
from adpulse.sources.store import TableStore
from tests.test_edges import ad

T0 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_latest_version_wins_and_ties_break_by_export(spark):
    data = [
        ad(ad_id=1, clicks=1, export_id=1, received_at=at(0)),
        ad(ad_id=1, clicks=2, export_id=2, received_at=at(5)),
        ad(ad_id=1, clicks=3, export_id=1, received_at=at(5)),
        ad(ad_id=None, clicks=9, received_at=at(9)),
    ]
    out = v.latest_versions(spark.createDataFrame(data, DELIVERED_SCHEMA)).collect()
    assert len(out) == 1 and out[0].clicks == 2 and out[0].export_id == 2


def test_tie_on_everything_but_values_keeps_the_last_in_column_order(spark):
    data = [ad(ad_id=1, spent=float("nan")), ad(ad_id=1, spent=5.0), ad(ad_id=1, spent=None)]
    out = v.latest_versions(spark.createDataFrame(data, DELIVERED_SCHEMA)).first()
    assert out.spent != out.spent  # NaN sorts above every number


def test_dropped_version_never_replaces_a_good_one(spark):
    data = [ad(ad_id=1, clicks=4, received_at=at(0)), ad(ad_id=1, clicks=-1, received_at=at(3))]
    manifest = spark.createDataFrame([(1,)], "export_id long")
    out = v.current_ad_lines(spark.createDataFrame(data, DELIVERED_SCHEMA), manifest).collect()
    assert [r.clicks for r in out] == [4]


def test_incremental_merge_equals_one_pass_and_reapplying_changes_nothing(spark):
    data = [
        ad(ad_id=i % 7, clicks=i, export_id=1 + i % 3, received_at=at(i % 3), report_date=dt.date(2026, 1, 1 + i % 2))
        for i in range(30)
    ] + [ad(ad_id=3, export_id=9, received_at=at(20))]
    logs = spark.createDataFrame(data, DELIVERED_SCHEMA)
    manifest = spark.createDataFrame([(e, at(e)) for e in (1, 2, 3)], "export_id long, delivered_at timestamp")
    merge = StagingMerge(TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    for e in (1, 2, 3):
        merge.apply(logs, manifest.where(F.col("export_id") == e))
    merge.apply(logs, manifest.where(F.col("export_id") == 2))
    assert merge.pending(manifest).count() == 0
    got = sorted(map(tuple, merge.read().collect()))
    want = sorted(map(tuple, v.current_ad_lines(logs, manifest).collect()))
    assert got == want
    assert all(r[11] != 9 for r in got)  # export 9 is not in the manifest


def test_restatement_deltas(spark):
    data = [
        ad(ad_id=1, impressions=10, spent=1.0, export_id=1, received_at=at(0)),
        ad(ad_id=1, impressions=15, spent=None, export_id=2, received_at=at(30)),
        ad(ad_id=1, impressions=15, spent=None, export_id=2, received_at=at(30)),
        ad(ad_id=2, export_id=1, received_at=at(0)),
    ]
    out = v.restatement_deltas(spark.createDataFrame(data, DELIVERED_SCHEMA)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.versions, r.first_export_id, r.last_export_id, r.delta_impressions, r.delta_spent) == (2, 1, 2, 5, None)


def test_redelivered_rows_collapse_nan_equal(spark):
    data = [ad(spent=float("nan"))] * 3 + [ad(spent=1.0)]
    assert v.drop_redelivered(spark.createDataFrame(data, DELIVERED_SCHEMA)).count() == 2

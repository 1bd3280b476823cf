"""Jobs that keep a table between runs, on small source folders built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from adpulse.operators import quality as q
from adpulse.plans import delivery, history, staging
from adpulse.plans.common import store, table_of
from adpulse.schema import DELIVERED_SCHEMA
from adpulse.sources.csvfiles import infer_column_types
from tests.test_edges import ad

UTC = dt.timezone.utc
DAY = dt.date(2026, 1, 1)


def at(day: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def deliver(spark, folder: str, export_id: int, day: int, rows: list[dict]) -> None:
    """Add an export of ``rows``, delivered on a day of January, to the tables in ``folder``."""
    logs = [ad(export_id=export_id, received_at=at(day), **r) for r in rows]
    spark.createDataFrame(logs, DELIVERED_SCHEMA).write.mode("append").parquet(f"{folder}/ad_logs.parquet")
    manifest = spark.createDataFrame([(export_id, DAY, at(day), "daily")], "export_id long, report_date date, delivered_at timestamp, kind string")
    manifest.write.mode("append").parquet(f"{folder}/export_manifest.parquet")


@pytest.fixture
def folder(spark) -> str:
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deliver(spark, path, 1, 2, [{"ad_id": 1, "clicks": 1}, {"ad_id": 2, "clicks": 1}])
    return path


def test_merged_staging_applies_only_new_exports(spark, folder):
    assert delivery.upsert_staging(spark, folder).count() == 2
    deliver(spark, folder, 2, 3, [{"ad_id": 1, "clicks": 7}])
    got = {r.ad_id: r.clicks for r in delivery.upsert_staging(spark, folder).collect()}
    assert got == {1: 7, 2: 1}
    merge = delivery.StagingMerge(store(spark), table_of("merged_staging", folder))
    assert [b.rows for b in merge.st.batches(merge.applied_table)] == [1, 1]
    delivery.upsert_staging(spark, folder)
    assert len(merge.st.batches(merge.applied_table)) == 2


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_incremental_load_goes_on_from_its_mark_in_any_time_zone(spark, folder, zone):
    assert history.incremental_export_load(spark, folder).count() == 2
    deliver(spark, folder, 2, 2, [{"ad_id": 3}])
    deliver(spark, folder, 3, 4, [{"ad_id": 4}])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert sorted(r.ad_id for r in history.incremental_export_load(spark, folder).collect()) == [1, 2, 3, 4]
        assert history.incremental_export_load(spark, folder).count() == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_backfill_replaces_only_its_days(spark, folder):
    deliver(spark, folder, 2, 3, [{"ad_id": 5, "report_date": dt.date(2026, 1, 2)}])
    history.backfill_daily_partitions(spark, folder)
    deliver(spark, folder, 3, 4, [{"ad_id": 1, "clicks": 9}, {"ad_id": 5, "clicks": 9, "report_date": dt.date(2026, 1, 2)}])
    table = history.backfill_daily_partitions(spark, folder, DAY, DAY)
    assert {str(r.report_date): r.clicks for r in table.collect()} == {"2026-01-01": 10, "2026-01-02": 1}


def test_history_appends_versions_and_closes_earlier_ones(spark, folder):
    def versions():
        rows = history.campaign_metrics_history(spark, folder).collect()
        return sorted((r.xyz_campaign_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.ads, r.clicks, r.spent) for r in rows)

    assert versions() == [(10, 2, None, 2, 2, 2.0)]
    deliver(spark, folder, 2, 5, [{"ad_id": 1, "camp": 11}, {"ad_id": 2, "camp": 11}])
    # Campaign 10 has lost both lines: its last version is one of zeros.
    expected = [(10, 2, 5, 2, 2, 2.0), (10, 5, None, 0, 0, 0.0), (11, 5, None, 2, 2, 2.0)]
    assert versions() == expected and versions() == expected
    table = table_of("campaign_metrics_history", folder)
    assert [b.rows for b in store(spark).batches(table)] == [1, 2]
    early = history.campaign_metrics_history(spark, folder, through=dt.date(2026, 1, 3)).collect()
    assert [(r.xyz_campaign_id, r.valid_to) for r in early] == [(10, None)]


def test_csv_files_become_staging_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("ad_id,age,gender, Clicks ,Spent\n1, 30-34 ,M,3,1.5\n2,NA,f,NULL,\n3,30-34,m,-1,2\n")
    rows = staging.load_csv_files(spark, folder, "staging_from_csv").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "30-34", "m", 3, 1.5), (2, None, "f", 0, 0.0)]


def test_csv_cells_are_typed_once_before_cleaning(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("ad_id,Clicks\n1,12.0\n2,-1\n")
    cleaned = []
    write = staging.write_staging
    monkeypatch.setattr(staging, "write_staging", lambda st, rows, table: cleaned.append(rows) or write(st, rows, table))
    assert [tuple(r) for r in staging.load_csv_files(spark, folder, "staging_typed_once").collect()] == [(1, 12)]
    assert not any(f.endswith(".csv") for f in cleaned[0].inputFiles())


def test_missing_tokens_do_not_decide_a_type(spark):
    df = spark.createDataFrame([("1", "1.5", "x"), ("NA", "NULL", "NA")], "a string, b string, c string")
    assert infer_column_types(df) == {"a": "bigint", "b": "double", "c": "string"}


def test_check_from_a_condition(spark):
    df = spark.createDataFrame([(1, 5), (9, 5), (None, 5)], "clicks int, impressions int")
    result = q.run_checks(df, [q.failing_where("clicks_within_impressions", "clicks", "clicks > impressions")])
    assert result.rows == (("clicks_within_impressions", "clicks", 1, False),)

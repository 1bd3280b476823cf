"""Versioned store semantics and the gated, resumable refresh."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adpulse.operators import quality as q
from adpulse.plans.refresh import REPAIRED_REFRESH_SQL, RefreshStopped, published_totals, refresh, repair_and_refresh, repaired_refresh
from adpulse.schema import DELIVERED_SCHEMA
from adpulse.sources.store import TableStore
from tests.compare import assert_same, duck
from tests.test_edges import ad


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")


def test_failed_replace_keeps_previous_version(spark):
    st = fresh_store(spark)
    st.replace("t", spark.range(3))
    # A write that fails part-way: the expression raises on one row.
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        st.replace("t", broken)
    assert sorted(r.id for r in st.read("t").collect()) == [0, 1, 2]
    st.replace("t", spark.range(4, 6))
    assert sorted(r.id for r in st.read("t").collect()) == [4, 5]


def test_table_can_replace_itself_from_its_own_rows(spark):
    st = fresh_store(spark)
    st.replace("t", spark.range(3))
    st.replace("t", st.read("t").withColumn("id", F.col("id") + 10))
    assert sorted(r.id for r in st.read("t").collect()) == [10, 11, 12]


def test_partition_replace_touches_only_listed_partitions(spark):
    st = fresh_store(spark)
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    st.replace_partitions("p", df, "k", ["a", "b", "c"])
    st.replace_partitions("p", spark.createDataFrame([("b", 20)], "k string, v int"), "k", ["b", "z"])
    assert sorted((r.k, r.v) for r in st.read("p").collect()) == [("a", 1), ("b", 20), ("c", 3)]
    with pytest.raises(ValueError):
        st.replace_partitions("p", df, "k", ["a"])


def test_append_batches_and_notes(spark):
    st = fresh_store(spark)
    st.append("b", spark.range(2), {"batch_id": 0})
    st.append("b", spark.range(2, 3), {"batch_id": 1})
    assert st.read("b").count() == 3
    assert [b.rows for b in st.batches("b")] == [2, 1]


def test_reader_opens_one_log_file(spark):
    st = fresh_store(spark)
    st.replace("t", spark.range(2))
    st.append("b", spark.range(1), {"n": 0})
    first, batch = st.current("t"), st.batches("b")[0]
    for _ in range(50):
        st._commit("t", [first])
        st._commit("b", [batch])
    # Only the newest file holds what a reader needs: older ones may be unreadable.
    for table in ("t", "b"):
        files = sorted(glob.glob(f"{st.root}/{table}/_log/*.json"))
        assert len(files) == 51
        for path in files[:-1]:
            with open(path, "w") as out:
                out.write("not a log")
            os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    assert st.read("t").count() == 2 and st.read("b").count() == 51


def test_writers_that_finish_together_keep_both_changes(spark, monkeypatch):
    st = fresh_store(spark)
    other = TableStore(spark, st.root)
    st.append("b", spark.range(1))
    newest = st._newest

    def overtaken(table):
        seen = newest(table)
        monkeypatch.setattr(st, "_newest", newest)
        other.append(table, spark.range(10, 12))
        return seen

    monkeypatch.setattr(st, "_newest", overtaken)
    st.append("b", spark.range(5, 6))
    assert sorted(r.id for r in st.read("b").collect()) == [0, 5, 10, 11]


def _logs(spark, rows):
    return spark.createDataFrame(rows, DELIVERED_SCHEMA)


def test_refresh_on_clean_rows_writes_all_five_tables(spark):
    st = fresh_store(spark)
    result = refresh(spark, _logs(spark, [ad(ad_id=1), ad(ad_id=2, gender="f")]), st)
    assert [s[1] for s in result.steps] == ["done"] * 7
    assert set(result.tables) == {"staging", "staged_logs", "campaign_metrics", "enriched_logs", "segment_metrics"}
    assert result.reports["contract_gate"].passed


def test_gate_one_failure_stops_after_staging(spark):
    st = fresh_store(spark)
    result = refresh(spark, _logs(spark, [ad(ad_id=1), ad(ad_id=1)]), st)
    status = dict((s[0], s[1]) for s in result.steps)
    assert status["clean"] == "done" and status["staging_gate"] == "failed"
    assert all(status[s] == "skipped" for s in ("staged_logs", "campaign_metrics", "contract_gate", "enriched_logs", "segment_metrics"))
    assert not st.exists("staged_logs")


def test_gate_two_failure_leaves_three_tables(spark):
    st = fresh_store(spark)
    result = refresh(spark, _logs(spark, [ad(ad_id=1, camp=10), ad(ad_id=1, camp=11)]), st)
    status = dict((s[0], s[1]) for s in result.steps)
    assert status["contract_gate"] == "failed" and status["enriched_logs"] == "skipped"
    assert st.exists("campaign_metrics") and not st.exists("enriched_logs")
    unique = [r for r in result.reports["contract_gate"].rows if r[0] == "unique"][0]
    assert unique[2] == 1


@pytest.mark.parametrize("stop_after", ["clean", "staged_logs", "contract_gate", "enriched_logs"])
def test_resume_matches_uninterrupted_run(spark, stop_after):
    data = [ad(ad_id=i, gender="m" if i % 2 else "f", clicks=i) for i in range(1, 6)]
    plain = refresh(spark, _logs(spark, data), fresh_store(spark))
    st = fresh_store(spark)
    with pytest.raises(RefreshStopped):
        refresh(spark, _logs(spark, data), st, run_id="r1", stop_after=stop_after)
    resumed = refresh(spark, _logs(spark, data), st, run_id="r1")
    again = refresh(spark, _logs(spark, data), st, run_id="r1")
    assert [(s[0], s[2]) for s in resumed.steps] == [(s[0], s[2]) for s in plain.steps]
    reused = [s[0] for s in resumed.steps if s[1] == "reused"]
    assert reused and reused[-1] == stop_after
    assert all(s[1] == "reused" for s in again.steps)
    for table in plain.tables:
        a = sorted(map(tuple, plain.tables and st.read_version(resumed.tables[table]).collect()))
        b = sorted(map(tuple, st.spark.read.parquet(plain.tables[table].path).collect()))
        assert a == b


def test_repair_sets_rows_aside_and_passes_both_gates(spark):
    late = dt.datetime(2026, 1, 9, tzinfo=dt.timezone.utc)
    data = [
        ad(ad_id=1, clicks=1), ad(ad_id=1, clicks=2, received_at=late), ad(ad_id=1, clicks=2, received_at=late), ad(ad_id=1, camp=11, clicks=9),
        ad(ad_id=2, gender=" F"), ad(ad_id=2, gender="f"), ad(ad_id=3, gender="x"), ad(ad_id=None), ad(ad_id=4, spent=-1.0), ad(ad_id=5, age=None), (None,) * 11 + ad()[11:],
    ]
    st = fresh_store(spark)
    result = repair_and_refresh(spark, _logs(spark, data), st)
    assert [s[1] for s in result.steps] == ["done"] * 7
    assert sum(len(r.rows) for r in result.reports.values()) == 24
    assert sorted((r.ad_id, r.clicks, r.gender) for r in st.read("staging").collect()) == [(1, 2, "m"), (2, 1, "f")]
    aside = [r.reason for r in st.read("set_aside").collect()]
    assert sorted(aside) == ["all_empty", "bad_gender", "missing_age", "missing_id", "negative_measure"] + ["superseded"] * 4
    totals = published_totals(st, result).collect()
    assert {r.table_name for r in totals} == set(result.tables) and len({tuple(r)[2:] for r in totals}) == 1
    again = repair_and_refresh(spark, _logs(spark, data + data[1:3]), st)
    assert sorted(map(tuple, published_totals(st, again).collect())) == sorted(map(tuple, totals))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_repaired_refresh_matches_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(repaired_refresh(spark, source), duck(source), REPAIRED_REFRESH_SQL)


def test_gate_reports_are_returned(spark):
    st = fresh_store(spark)
    result = refresh(spark, _logs(spark, [ad(ad_id=1, gender="x")]), st)
    reports = result.check_reports(spark)
    assert set(reports) == {"staging_gate", "contract_gate"}
    rejected = reports["contract_gate"].where("check_name = 'accepted_values'").first()
    assert rejected.failures == 1 and rejected.passed is False
    assert q.REPORT_SCHEMA == reports["staging_gate"].schema


def test_incremental_loader_restart_neither_loses_nor_doubles(spark):
    from adpulse.operators.cleaning import clean_ad_logs
    from adpulse.plans.history import ExportLoader

    t0 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    data = [ad(ad_id=i, export_id=1 + i % 4, received_at=t0) for i in range(20)]
    logs = spark.createDataFrame(data, DELIVERED_SCHEMA)
    manifest = spark.createDataFrame(
        [(e, t0 + dt.timedelta(days=e)) for e in (1, 2, 3)], "export_id long, delivered_at timestamp"
    )
    st = fresh_store(spark)
    loader = ExportLoader(st)
    assert loader.run(logs, manifest, t0 + dt.timedelta(days=2, hours=1)) == 2
    # A run that stops after writing but before committing leaves nothing visible.
    spark.range(3).write.parquet(st.root + "/incremental_staging/b-uncommitted")
    restarted = ExportLoader(st)
    assert restarted.loaded_exports() == {1, 2}
    assert restarted.run(logs, manifest, t0 + dt.timedelta(days=5)) == 1
    assert restarted.run(logs, manifest, t0 + dt.timedelta(days=9)) == 0
    got = sorted(map(tuple, restarted.read().collect()))
    want = sorted(map(tuple, clean_ad_logs(logs.where("export_id IN (1, 2, 3)")).collect()))
    assert got == want

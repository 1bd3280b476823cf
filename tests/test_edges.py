"""Edge cases of cleaning, rates and checks on small rows built here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adpulse.functions.rates import decimal_ratio, range_midpoint, ratio_if_positive, ratio_or_null, ratio_or_zero
from adpulse.functions.text import gender_label, normalize_header, strip_ws
from adpulse.operators import quality as q
from adpulse.operators import rollups
from adpulse.operators.cleaning import clean_ad_logs, normalize_headers
from adpulse.schema import DELIVERED_SCHEMA
from adpulse.sources.csvfiles import read_ad_csv


def rows(spark, data):
    return spark.createDataFrame(data, DELIVERED_SCHEMA)


def ad(ad_id=1, camp=10, fb=100, age="30-34", gender="m", interest=15, impressions=10, clicks=1, spent=1.0,
       total=0, approved=0, export_id=1, report_date=None, received_at=None):
    import datetime as dt

    return (ad_id, camp, fb, age, gender, interest, impressions, clicks, spent, total, approved, export_id,
            report_date or dt.date(2026, 1, 1), received_at or dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))


def test_header_normalization(spark):
    df = spark.createDataFrame([(1,)], "` Total  Conv ` int")
    assert normalize_headers(df).columns == ["total__conv"]
    assert spark.range(1).select(normalize_header(F.lit(" Total  Conversion ")).alias("x")).first().x == "total__conversion"
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A` int, ` a` int"))


def test_only_ad_id_row_is_kept(spark):
    r = (5,) + (None,) * 13
    out = clean_ad_logs(rows(spark, [r])).collect()
    assert len(out) == 1 and out[0].impressions == 0 and out[0].spent == 0.0 and out[0].interest == "NA"


def test_all_empty_row_dropped_but_delivery_columns_do_not_count(spark):
    r = (None,) * 11 + ad()[11:]
    assert clean_ad_logs(rows(spark, [r])).count() == 0


def test_row_with_only_a_nan_spent_is_empty(spark):
    r = (None,) * 8 + (float("nan"), None, None) + ad()[11:]
    assert clean_ad_logs(rows(spark, [r, ad(ad_id=4, spent=float("nan"))])).count() == 1


def test_nan_spent_becomes_zero_and_negative_rows_go(spark):
    data = [ad(ad_id=1, spent=float("nan")), ad(ad_id=2, clicks=-1), ad(ad_id=3, impressions=0)]
    out = {r.ad_id: r for r in clean_ad_logs(rows(spark, data)).collect()}
    assert sorted(out) == [1, 3] and out[1].spent == 0.0


def test_unicode_strip(spark):
    data = [ad(ad_id=1, gender="\tM\n", age=" 30-34 "), ad(ad_id=2, gender=None, age=None)]
    out = {r.ad_id: r for r in clean_ad_logs(rows(spark, data)).collect()}
    assert out[1].gender == "m" and out[1].age == "30-34"
    assert out[2].gender is None and out[2].age is None
    legacy = {r.ad_id: r for r in clean_ad_logs(rows(spark, data), missing_text="nan").collect()}
    assert legacy[2].gender == "nan" and legacy[2].age == "nan"
    assert spark.range(1).select(strip_ws(F.lit(" x　")).alias("s")).first().s == "x"


def test_interest_text_from_integer_and_null(spark):
    out = {r.ad_id: r.interest for r in clean_ad_logs(rows(spark, [ad(ad_id=1, interest=15), ad(ad_id=2, interest=None)])).collect()}
    assert out == {1: "15", 2: "NA"}


def test_three_division_guards(spark):
    df = spark.createDataFrame([(None, 5), (3, 0), (3, None), (-2, -4)], "n long, d long")
    got = df.select(
        ratio_or_zero("n", "d").alias("ad"), ratio_or_null("n", "d").alias("rep"),
        ratio_if_positive("n", "d").alias("seg"), decimal_ratio("n", "d").alias("ctr"),
    ).collect()
    assert [r.ad for r in got] == [0.0, 0.0, 0.0, 0.5]
    assert [r.rep for r in got] == [None, None, None, 0.5]
    assert [r.seg for r in got] == [None, 0.0, 0.0, 0.0]
    assert got[0].ctr is None and got[1].ctr is None


def test_age_midpoint(spark):
    df = spark.createDataFrame([("30-34",), ("35-44-54",), ("25 - 34",), ("65+",), ("25–34",), ("30",), (None,), ("a-b",)], "age string")
    got = [r.m for r in df.select(range_midpoint("age").alias("m")).collect()]
    assert got == [32.0, 39.5, 29.5, None, None, None, None, None]
    with pytest.raises(Exception):
        df.where(F.col("age") == "a-b").select(range_midpoint("age", strict=True)).collect()


def test_gender_label_is_case_sensitive(spark):
    df = spark.createDataFrame([("m",), ("f",), ("M",), ("o",), (None,)], "g string")
    assert [r.x for r in df.select(gender_label("g").alias("x")).collect()] == ["Male", "Female", "Other", "Other", "Other"]


def test_failure_units(spark):
    # One key three times: one duplicate group, one repeated ad_id.
    data = [ad(ad_id=7)] * 3
    # Two NULL ad_ids in the same campaigns: two null rows, one group, no repeated value.
    data += [ad(ad_id=None, camp=20, fb=200)] * 2
    df = clean_ad_logs(rows(spark, data))
    counts = dict(zip([c.check_name + ":" + c.column_name for c in q.STAGING_CHECKS], q.failure_counts(df, q.STAGING_CHECKS)))
    assert counts["not_null:ad_id"] == 2
    assert counts["duplicate_keys:ad_id,xyz_campaign_id,fb_campaign_id"] == 2
    staged = rollups.staged_logs(df)
    c2 = dict(zip([c.check_name + ":" + c.column_name for c in q.CONTRACT_CHECKS], q.failure_counts(staged, q.CONTRACT_CHECKS)))
    assert c2["unique:ad_id"] == 1 and c2["not_null:ad_id"] == 2


def test_ad_in_two_campaigns_passes_gate_one_fails_gate_two(spark):
    df = clean_ad_logs(rows(spark, [ad(ad_id=1, camp=10), ad(ad_id=1, camp=11)]))
    assert q.run_checks(df, q.STAGING_CHECKS).passed
    assert not q.run_checks(rollups.staged_logs(df), q.CONTRACT_CHECKS).passed


def test_empty_table_passes_and_rollups_are_empty(spark):
    df = clean_ad_logs(rows(spark, []))
    assert q.run_checks(df, q.STAGING_CHECKS).passed
    assert q.run_checks(rollups.staged_logs(df), q.CONTRACT_CHECKS).passed
    assert rollups.campaign_metrics(rollups.staged_logs(df)).count() == 0
    assert rollups.segment_metrics(rollups.enriched_logs(df)).count() == 0


def test_gender_o_fails_gate_two_and_labels_other(spark):
    df = clean_ad_logs(rows(spark, [ad(gender="o")]))
    report = q.run_checks(rollups.staged_logs(df), q.CONTRACT_CHECKS)
    assert not report.passed
    assert rollups.enriched_logs(df).first().gender == "Other"


def test_missing_spent_column_warns_in_cleaning_and_gate_one_raises(spark):
    df = rows(spark, [ad()]).drop("spent")
    cleaned = clean_ad_logs(df)
    assert "spent" not in cleaned.columns
    with pytest.raises(ValueError):
        q.run_checks(cleaned, q.STAGING_CHECKS)


def test_extra_column_kept_in_staging_and_enriched_not_in_staged(spark):
    df = rows(spark, [ad()]).withColumn("notes", F.lit("x"))
    cleaned = clean_ad_logs(df)
    assert "notes" in cleaned.columns and "notes" in rollups.enriched_logs(cleaned).columns
    assert "notes" not in rollups.staged_logs(cleaned).columns


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "f.csv")
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_csv_rejects_text_in_measures_and_surplus_fields(spark):
    head = "ad_id,impressions,clicks\n"
    for row, problem in (("1,10,abc", "clicks is not a whole number: abc"), ("1,10,2,9", "more fields"), ("1,10,2.5", "clicks is not a whole number"), ("1,10,2,", "more fields")):
        for query in (lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("ad_id").collect()):
            with pytest.raises(Exception, match=problem):
                query(read_ad_csv(spark, _csv(head + "7,1,1\n" + row + "\n")))
    ok = read_ad_csv(spark, _csv(head + '1,12.0,"3"\n2,NA,\n3\n')).collect()
    assert ok[0].impressions == 12 and ok[0].clicks == 3 and ok[1].impressions is None and ok[2].ad_id == 3


def test_csv_is_scanned_once(spark):
    typed = read_ad_csv(spark, _csv("ad_id,gender,spent\n1,m,2\n"))
    assert typed._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_multiline_csv_keeps_text_whole(spark):
    text = 'ad_id,gender,notes\n1," M\n","a, ""b""\r\n\n c ,"\n2,f,"NA"\n'
    found = read_ad_csv(spark, _csv(text), multiline=True).collect()
    assert [tuple(r) for r in found] == [(1, " M\n", 'a, "b"\r\n\n c ,'), (2, "f", None)]


def test_csv_quotes_and_padding(spark):
    text = 'ad_id,gender,notes\n1," M","said ""hi"", then left"\n'
    r = read_ad_csv(spark, _csv(text)).first()
    assert r.gender == " M" and r.notes == 'said "hi", then left'
    assert r.ad_id == 1

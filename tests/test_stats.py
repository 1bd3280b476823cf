"""Statistical and approximate jobs checked against brute force or their stated bounds."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adpulse.operators.ordering import ranked_running_total
from adpulse.operators.stats import exact_median
from adpulse.plans import delivery, learning, reports
from adpulse.plans.delivery import current_lines
from adpulse.schema import DELIVERED_SCHEMA
from tests.test_edges import ad


@pytest.fixture(scope="module")
def sf(sf01):
    return sf01


def test_exact_median_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [(1, float(rnd.randint(0, 50))) for _ in range(20001)]  # hot group, many ties, odd count
    rows += [(2, float(x)) for x in (5, 1, 3, 2)]  # even count
    rows += [(3, 7.5)]
    got = {r.k: (r.lines, r.median) for r in exact_median(spark.createDataFrame(rows, "k long, v double"), "k", "v").collect()}
    want = pd.DataFrame(rows, columns=["k", "v"]).groupby("k")["v"].agg(["count", "median"])
    for k, row in want.iterrows():
        assert got[k] == (row["count"], row["median"])


def test_exact_median_small_accuracy_still_exact(spark):
    rows = [(1, float(i % 97) / 3) for i in range(5000)] + [(2, 1.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.median for r in exact_median(df, "k", "v", accuracy=10).collect()}
    assert got[1] == float(np.median([v for k, v in rows if k == 1])) and got[2] == 1.0


def test_ranked_running_total_matches_pandas(spark):
    rows = [(i, float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double")
    out = ranked_running_total(df, [F.col("v").desc(), F.col("id").asc()], "v", partitions=4).toPandas()
    ref = pd.DataFrame(rows, columns=["id", "v"]).sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    ref["rank"] = range(1, len(ref) + 1)
    ref["running_total"] = ref["v"].cumsum()
    merged = out.merge(ref, on="id", suffixes=("", "_ref"))
    assert (merged["rank"] == merged["rank_ref"]).all()
    assert np.allclose(merged["running_total"], merged["running_total_ref"])


def test_approx_distinct_ads_within_bound(spark, sf):
    exact = {r.xyz_campaign_id: r.n for r in delivery.tables(spark, sf).ad_logs.groupBy("xyz_campaign_id").agg(F.count_distinct("ad_id").alias("n")).collect()}
    for r in reports.approx_distinct_ads(spark, sf).collect():
        e = exact[r.xyz_campaign_id]
        assert abs(r.approx_ads - e) <= max(1, 0.05 * e)


def _rank_ok(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    target = q * n
    return got in values and (lo - max(1, tol * n) <= target <= hi + max(1, tol * n))


def test_approx_cpc_quantiles_rank_error(spark, sf):
    lines = current_lines(spark, sf).where("xyz_campaign_id IS NOT NULL AND clicks > 0").select(
        "xyz_campaign_id", (F.col("spent") / F.col("clicks")).alias("cpc")).toPandas()
    groups = lines.groupby("xyz_campaign_id")["cpc"].apply(list).to_dict()
    for r in reports.approx_cpc_quantiles(spark, sf).collect():
        vals = groups[r.xyz_campaign_id]
        assert r.lines == len(vals)
        assert _rank_ok(vals, 0.5, r.cpc_p50, 0.01) and _rank_ok(vals, 0.9, r.cpc_p90, 0.01)


def test_delivery_latency_quantiles_rank_error(spark, sf):
    rows = delivery.delivery_latency_quantiles(spark, sf).collect()
    t = delivery.tables(spark, sf)
    logs = t.ad_logs.join(t.export_manifest.select("export_id", "kind"), "export_id").select(
        "kind", ((F.unix_micros("received_at") - F.unix_date("report_date").cast("long") * 86400000000) / 3.6e9).alias("h")).toPandas()
    for r in rows:
        vals = logs[logs.kind == r.kind]["h"].tolist()
        assert r.rows == len(vals)
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert _rank_ok(vals, q, got, 0.01)


def test_heavy_hitters_bounds(spark, sf):
    from adpulse.operators.cleaning import clean_ad_logs

    per = clean_ad_logs(delivery.tables(spark, sf).ad_logs).groupBy("interest").agg(F.sum("impressions").alias("s")).toPandas()
    total = per["s"].sum()
    got = {r.interest: r.est_impressions for r in reports.heavy_hitter_interests(spark, sf).collect()}
    for _, r in per.iterrows():
        if r["s"] >= 0.011 * total:
            assert r["interest"] in got
        if r["s"] < 0.009 * total:
            assert r["interest"] not in got
    truth = dict(zip(per["interest"], per["s"]))
    assert all(abs(v - truth[k]) <= 0.001 * total for k, v in got.items())


def test_stratified_sample_laws(spark, sf):
    a = reports.stratified_ad_sample(spark, sf, seed=5)
    b = reports.stratified_ad_sample(spark, sf, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.groupBy("ad_id", "report_date").count().where("count > 1").count() == 0
    assert a.exceptAll(current_lines(spark, sf)).count() == 0
    frac = a.count() / current_lines(spark, sf).count()
    assert 0.08 <= frac <= 0.12


def test_conversion_model_auc(spark, sf):
    scored = learning.conversion_model(spark, sf).toPandas()
    assert scored["probability"].between(0, 1).all()
    assert (scored["ad_id"] % 5 == 0).all()
    pos = scored[scored.label == 1]["probability"].to_numpy()
    neg = scored[scored.label == 0]["probability"].to_numpy()
    # AUC as the share of (positive, negative) pairs ranked correctly, via ranks.
    ranks = pd.Series(np.concatenate([pos, neg])).rank().to_numpy()
    auc = (ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.85


def test_gender_ztest_matches_formula(spark, sf):
    for r in reports.gender_ctr_ztest(spark, sf).collect():
        nf, nm, cf, cm = r.impressions_f, r.impressions_m, r.clicks_f, r.clicks_m
        if nf == 0 or nm == 0 or (cf + cm) in (0, nf + nm):
            assert r.z is None and r.p_value is None
            continue
        p = (cf + cm) / (nf + nm)
        z = (cf / nf - cm / nm) / math.sqrt(p * (1 - p) * (1 / nf + 1 / nm))
        assert math.isclose(r.z, z, rel_tol=1e-9)
        assert math.isclose(r.p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9, abs_tol=1e-300)


def test_segment_clusters_cover_each_segment_once(spark, sf):
    out = learning.segment_clusters(spark, sf, k=4).toPandas()
    assert not out.duplicated(["age", "gender", "interest"]).any()
    assert set(out["cluster"]).issubset(set(range(4)))


def test_spend_forecast_shape(spark, sf):
    out = learning.spend_forecast(spark, sf).toPandas()
    assert (out["forecast_spent"] >= 0).all()
    assert (out.groupby("xyz_campaign_id").size() == 7).all()
    last = current_lines(spark, sf).agg(F.max("report_date")).collect()[0][0]
    assert out["forecast_date"].min() == last + dt.timedelta(days=1)


def test_rollup_reconciliation_matches(spark, sf):
    assert all(r.matches for r in reports.rollup_reconciliation(spark, sf).collect())


def test_campaign_name_clash_folding():
    from adpulse.functions.unicode import fold_name

    assert fold_name("  Ｂlue  BOOKS ") == fold_name("blue books")
    assert fold_name("Niño") != fold_name("Nino")


def test_campaign_name_clashes_job(spark, sf):
    from adpulse.functions.unicode import fold_name

    camp = pd.read_parquet(os.path.join(sf, "campaigns.parquet"))
    camp["n"] = camp["campaign_name"].map(fold_name)
    want = {n: sorted(g["xyz_campaign_id"]) for n, g in camp.groupby("n") if g["xyz_campaign_id"].nunique() > 1}
    got = {r.normalized_name: r.xyz_campaign_ids for r in reports.campaign_name_clashes(spark, sf).collect()}
    assert got == want


def test_spend_forecast_beats_a_zero_forecast_on_held_out_days(spark, sf):
    from adpulse.operators.rollups import daily_campaign_metrics
    from adpulse.plans.learning import forecast_daily_spend

    daily = daily_campaign_metrics(current_lines(spark, sf)).where("xyz_campaign_id IS NOT NULL").cache()
    last = daily.agg(F.max("report_date")).collect()[0][0]
    cut = last - dt.timedelta(days=7)
    flights = delivery.tables(spark, sf).campaigns
    fc = forecast_daily_spend(daily.where(F.col("report_date") <= F.lit(cut)), flights, cut).toPandas()
    actual = daily.where(F.col("report_date") > F.lit(cut)).select("xyz_campaign_id", F.col("report_date").alias("forecast_date"), "spent").toPandas()
    # Scored on the held-out report days that have figures; a forecast missing for a campaign counts as 0.
    merged = actual.merge(fc, on=["xyz_campaign_id", "forecast_date"], how="left").fillna({"forecast_spent": 0.0})
    model_err = (merged["forecast_spent"] - merged["spent"]).abs().sum()
    zero_err = merged["spent"].abs().sum()
    assert model_err < zero_err


def test_ranks_survive_coalescing(spark):
    from adpulse.operators.ordering import ranked_running_total

    df = spark.createDataFrame([(i, float(i)) for i in range(1, 41)], "id long, v double")
    out = ranked_running_total(df, [F.col("v").desc(), F.col("id").asc()], "v", partitions=4).coalesce(1)
    want, total = [], 0.0
    for rank, i in enumerate(range(40, 0, -1), 1):
        total += i
        want.append((i, rank, total))
    assert sorted((r.id, r["rank"], r.running_total) for r in out.collect()) == sorted(want)


def test_store_keeps_partitioned_tables_without_rows_readable(spark, tmp_path):
    from adpulse.sources.store import TableStore

    st = TableStore(spark, str(tmp_path))
    none = spark.createDataFrame([], "day date, n long")
    assert st.read_version(st.replace("whole", none, partition_by="day")).count() == 0
    assert st.replace_partitions("parts", none, "day", ["2024-01-01"]) == {"2024-01-01": 0}
    assert st.read("parts").columns == ["day", "n"]


def test_models_read_stored_rows_instead_of_computing_the_ad_lines_in_every_step(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [ad(ad_id=i, age=f"age {i % 7}", clicks=i % 5, spent=float(i % 3), approved=i % 2) for i in range(40)]
    spark.createDataFrame(rows, DELIVERED_SCHEMA).write.parquet(f"{folder}/ad_logs.parquet")
    spark.createDataFrame([(1,)], "export_id long").write.parquet(f"{folder}/export_manifest.parquet")
    for job, n in ((learning.segment_clusters, 7), (learning.conversion_model, 8)):
        out = job(spark, folder)
        assert out.count() == n
        assert not any("ad_logs.parquet" in f for f in out.inputFiles())

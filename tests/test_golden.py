"""The nine-row golden CSV through staging, staged logs, both rollups and the enriched logs."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from adpulse.operators import quality as q
from adpulse.operators import rollups
from adpulse.operators.cleaning import clean_ad_logs
from adpulse.sources.csvfiles import read_ad_csv

# Made-up ad logs for the test; the spaces in the header and in ad 2 are deliberate.
GOLDEN_CSV = """ad_id,xyz_campaign_id,fb_campaign_id,age,gender,interest, Impressions ,Clicks,Spent,Total Conversion,Approved_Conversion
1,10,100,30-34,M,15,1000,10,12.5,2,1
2,10,100, 30-34 , m ,15,3000,20,27.5,1,0
3,10,101,35-39,F,16,0,0,0,0,0
,,,,,,,,,,
4,20,200,40-44,f,,500,,NA,1,
5,20,200,45-49,F,20,-1,1,1.0,0,0
6,20,201,45-49,M,20,19500,3,4.5,0,0
7,30,300,30-34,F,15,0,2,3.0,0,0
8,40,400,18-25,M,7,20000001,3000,1500.0,9,4
"""


@pytest.fixture(scope="module")
def staging(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "ads.csv")
    with open(path, "w") as fh:
        fh.write(GOLDEN_CSV)
    return clean_ad_logs(read_ad_csv(spark, path)).cache()


def test_read_and_clean(staging):
    rows = {r.ad_id: r for r in staging.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6, 7, 8]
    assert rows[2].age == "30-34" and rows[2].gender == "m"
    assert rows[4].interest == "NA" and rows[4].clicks == 0 and rows[4].spent == 0.0 and rows[4].approved_conversion == 0
    assert rows[1].interest == "15"


def test_campaign_metrics(staging):
    out = {r.xyz_campaign_id: r for r in rollups.campaign_metrics(rollups.staged_logs(staging)).collect()}
    assert (out[10].total_ads, out[10].total_impressions, out[10].total_clicks, out[10].total_spent) == (3, 4000, 30, 40.0)
    assert out[10].ctr == Decimal("0.0075")
    assert out[20].ctr == Decimal("0.0002")  # 3 / 20000 = 0.00015, a tie, rounds up
    assert out[30].ctr is None  # no impressions
    assert out[40].ctr == Decimal("0.0002")  # 0.000149999... rounds to 0.000150000 first
    assert out[40].total_approved_conversion == 4


def test_enriched_logs(staging):
    out = {r.ad_id: r for r in rollups.enriched_logs(staging).collect()}
    assert out[1].gender == "Male" and out[1].age_mid == 32.0 and out[1].click_rate == 1.0 and out[1].spent_rate == 125.0
    assert out[2].click_rate == 0.6666666666666667 and out[2].reach == 0.006666666666666667
    assert out[3].click_rate == 0.0 and out[3].spent_rate == 0.0
    assert out[7].spent_rate == 150.0 and out[7].click_rate == 0.0
    assert out[8].age_mid == 21.5 and out[8].click_rate == 0.014999999250000036 and out[8].reach == 0.00014999999250000037
    assert "campaign_id" in rollups.enriched_logs(staging).columns


def test_segment_metrics(staging):
    seg = rollups.segment_metrics(rollups.enriched_logs(staging))
    out = {(r.campaign_id, r.fb_campaign_id, r.age, r.gender, r.interest): r for r in seg.collect()}
    a = out[(10, 100, "30-34", "Male", "15")]
    assert (a.total_impressions, a.total_clicks, a.total_spent) == (4000, 30, 40.0)
    assert a.click_rate == 0.0075 and a.spent_rate == 1.3333333333333333 and a.reach == a.click_rate
    assert out[(20, 200, "40-44", "Female", "NA")].spent_rate == 0.0
    assert out[(30, 300, "30-34", "Female", "15")].click_rate == 0.0 and out[(30, 300, "30-34", "Female", "15")].spent_rate == 1.5
    assert len(out) == 6


def test_both_gates_pass(staging):
    assert q.run_checks(staging, q.STAGING_CHECKS).passed
    assert q.run_checks(rollups.staged_logs(staging), q.CONTRACT_CHECKS).passed

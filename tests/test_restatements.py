"""Ledger and restatement reports on small hand-written deliveries and against their reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adpulse.operators.versions import current_ad_lines
from adpulse.plans import restatements as r
from adpulse.schema import DELIVERED_SCHEMA
from tests.compare import assert_same, duck
from tests.test_edges import ad


def moment(month: int, day: int) -> dt.datetime:
    return dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def delivered(spark):
    """One line restated twice, one that moves to another campaign, one from an unknown campaign, made up for the test."""
    jan, feb = dt.date(2026, 1, 20), dt.date(2026, 2, 3)
    rows = [
        ad(ad_id=1, camp=10, spent=5.0, clicks=3, export_id=1, report_date=jan, received_at=moment(1, 21)),
        ad(ad_id=1, camp=10, spent=7.0, clicks=4, export_id=2, report_date=jan, received_at=moment(2, 2)),
        ad(ad_id=1, camp=10, spent=7.0, clicks=4, export_id=2, report_date=jan, received_at=moment(2, 2)),
        # Merged last, although it arrived before export 2: it never replaces the stored row.
        ad(ad_id=1, camp=10, spent=1.0, clicks=1, export_id=3, report_date=jan, received_at=moment(1, 30)),
        ad(ad_id=2, camp=10, spent=2.0, export_id=1, report_date=jan, received_at=moment(1, 21)),
        ad(ad_id=2, camp=20, spent=3.0, export_id=2, report_date=jan, received_at=moment(2, 2)),
        ad(ad_id=2, camp=20, spent=-3.0, export_id=3, report_date=jan, received_at=moment(4, 2)),
        ad(ad_id=3, camp=99, spent=4.0, export_id=3, report_date=feb, received_at=moment(2, 4)),
        ad(ad_id=4, camp=10, spent=8.0, export_id=77, report_date=feb, received_at=moment(2, 4)),
    ]
    exports = [(1, moment(1, 21), "daily"), (2, moment(2, 2), "restatement"), (3, moment(4, 2), "restatement")]
    return (
        spark.createDataFrame(rows, DELIVERED_SCHEMA),
        spark.createDataFrame(exports, "export_id long, delivered_at timestamp, kind string"),
        spark.createDataFrame([(10, "A"), (11, "A"), (20, "B"), (30, "C")], "xyz_campaign_id long, advertiser string"),
    )


def test_spend_is_booked_in_the_month_it_became_known(spark, delivered):
    found = {(x.month.month, x.advertiser): (x.booked_current, x.booked_earlier, x.balance) for x in r.spend_ledger(*delivered).collect()}
    assert len(found) == 4 * 4
    assert found[1, "A"] == (3, 0, 3)  # the latest row of January for ad 1, and ad 2
    assert found[2, "A"] == (0, 4, 7)  # ad 1 restated from 1 to 7, ad 2 gone to B
    assert found[2, "B"] == (0, 3, 3)
    assert found[2, None] == (4, 0, 4)
    assert found[3, "A"] == (0, 0, 7) and found[4, "B"] == (0, 0, 3) and found[4, "C"] == (0, 0, 0)


def test_later_deliveries_leave_closed_months_alone(spark, delivered):
    ad_logs, manifest, campaigns = delivered
    full = {(x.month, x.advertiser): tuple(x) for x in r.spend_ledger(ad_logs, manifest, campaigns).collect()}
    early = r.spend_ledger(ad_logs.where("received_at < '2026-02-01'"), manifest, campaigns).collect()
    assert early and all(full[x.month, x.advertiser] == tuple(x) for x in early)


def test_impact_equals_merging_the_exports_one_by_one(spark, delivered):
    ad_logs, manifest, _ = delivered
    expected, done, before = {}, [], {}
    for export in manifest.orderBy("delivered_at", "export_id").collect():
        done.append(export.export_id)
        applied = manifest.where(manifest.export_id.isin(done))
        after = {(x.ad_id, x.report_date): x for x in current_ad_lines(ad_logs, applied).collect()}
        for key, x in after.items():
            old = before.get(key)
            if export.kind != "restatement" or x == old:
                continue
            for side, sign in ((x, 1), (old, -1)):
                if side is not None:
                    entry = expected.setdefault((export.export_id, side.xyz_campaign_id), [set(), set(), 0, Decimal(0)])
                    entry[0].add(key)
                    entry[1] |= {key} if old is None else set()
                    entry[2] += sign * side.clicks
                    entry[3] += sign * Decimal(str(side.spent))
        before = after
    found = {(x.export_id, x.xyz_campaign_id): (x.lines, x.new_lines, x.delta_clicks, x.delta_spent) for x in r.restated_totals(ad_logs, manifest).collect()}
    assert found == {k: (len(a), len(b), c, d) for k, (a, b, c, d) in expected.items()}
    assert found[2, 10] == (2, 0, 0, 0) and found[3, 99] == (1, 1, 1, 4)


def test_no_deliveries(spark, delivered):
    ad_logs, manifest, campaigns = delivered
    assert r.spend_ledger(ad_logs.limit(0), manifest, campaigns).collect() == []
    assert r.restated_totals(ad_logs.limit(0), manifest).collect() == []


@pytest.mark.parametrize("name", ["advertiser_spend_ledger", "restatement_impact"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reports_match_reference_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    assert_same(getattr(r, name)(spark, source), duck(source), getattr(r, f"{name.upper()}_SQL"))

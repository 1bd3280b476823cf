"""Time-aware jobs: daily partition backfills, as-of totals, versioned history, incremental loads."""

from __future__ import annotations

import datetime as _dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.timeutil import utc_date
from adpulse.operators import versions as v
from adpulse.operators.cleaning import clean_ad_logs as clean
from adpulse.operators.rollups import daily_campaign_metrics as daily_metrics
from adpulse.plans.common import store, table_of, tables
from adpulse.plans.sql_fragments import CLEANED, CURRENT_LINES, money_sum
from adpulse.schema import AD_LINE_KEY, DELIVERED_COLUMNS
from adpulse.sources.store import TableStore

log = logging.getLogger("adpulse")

DAILY_TABLE = "daily_campaign_metrics"


def _days(first: _dt.date, last: _dt.date) -> list[str]:
    return [str(first + _dt.timedelta(days=i)) for i in range((last - first).days + 1)]


def backfill(st: TableStore, ad_logs: DataFrame, manifest: DataFrame, first_day: _dt.date, last_day: _dt.date,
             table: str = DAILY_TABLE) -> dict[str, int]:
    """Recompute the daily campaign metrics of report days first_day..last_day and replace only those partitions.

    The report-day filter reaches the scan; partitions outside the range keep
    their rows, and a day in range without input ends with no rows.  Until
    the commit, every partition stays readable with its previous rows.
    """
    in_range = ad_logs.where(F.col("report_date").between(F.lit(first_day), F.lit(last_day)))
    metrics = daily_metrics(v.current_ad_lines(in_range, manifest))
    return st.replace_partitions(table, metrics, "report_date", _days(first_day, last_day))


def backfill_daily_partitions(spark: SparkSession, source_dir: str, first_day: _dt.date | None = None,
                              last_day: _dt.date | None = None) -> DataFrame:
    """Backfill a range of report days of the stored daily campaign metrics and return the table.

    The table is kept between runs, one per source folder; only the first run
    builds it from all delivered days.  Without a range, the middle third of
    the delivered report days is backfilled.
    """
    t = tables(spark, source_dir)
    st, table = store(spark), table_of(DAILY_TABLE, source_dir)
    lo, hi = t.ad_logs.agg(F.min("report_date"), F.max("report_date")).collect()[0]
    if lo is None:
        return spark.createDataFrame([], daily_metrics(v.current_ad_lines(t.ad_logs, t.export_manifest)).schema)
    if not st.exists(table):
        backfill(st, t.ad_logs, t.export_manifest, lo, hi, table)
    span = (hi - lo).days
    first = first_day or lo + _dt.timedelta(days=span // 3)
    last = last_day or lo + _dt.timedelta(days=2 * span // 3)
    counts = backfill(st, t.ad_logs, t.export_manifest, first, last, table)
    log.info("backfilled %d report days (%s..%s), %d rows", len(counts), first, last, sum(counts.values()))
    return st.read(table).select(
        "xyz_campaign_id", "report_date", "ads", "impressions", "clicks", "spent", "total_conversion", "approved_conversion", "ctr"
    )


def as_of_totals(ad_logs: DataFrame, manifest: DataFrame, as_of) -> DataFrame:
    """Campaign totals as known at ``as_of``: only rows received before it, latest version per line."""
    known = ad_logs.where(F.col("received_at") < F.lit(as_of))
    lines = v.current_ad_lines(known, manifest).where(F.col("xyz_campaign_id").isNotNull())
    return lines.groupBy("xyz_campaign_id").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.col("spent").cast("decimal(28,6)")).cast("double").alias("spent"),
        F.sum("approved_conversion").alias("approved_conversion"),
    )


def campaign_metrics_as_of(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Campaign totals as known at ``as_of`` (default: halfway through the arrivals)."""
    t = tables(spark, source_dir)
    if as_of is None:
        mid = t.ad_logs.agg(((F.min(F.unix_micros("received_at")) + F.max(F.unix_micros("received_at"))) / 2).cast("long")).collect()[0][0]
        if mid is None:
            mid = 0
        as_of = F.timestamp_micros(F.lit(mid))
    return as_of_totals(t.ad_logs, t.export_manifest, as_of)


def version_starts(ad_logs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per campaign, its metrics on every UTC arrival day (``valid_from``) after which they differ from before.

    A campaign that has lost all its lines to others has a version of zeros.

    Instead of recomputing the merged staging table for every day, each ad
    line contributes events: on every arrival day on which it gets a new
    current version, the new version's values are added to its campaign and
    the previous version's values are taken away.  Cumulative sums of the
    events per campaign give every day's snapshot; distinct ads come from the
    same cumulative count per (campaign, ad_id).  All windows run over
    pre-aggregated rows of one ad line, one (campaign, ad) or one campaign,
    bounded by the number of arrival days.
    """
    rows = clean(v.in_manifest(ad_logs, manifest)).where(F.col("ad_id").isNotNull())
    rows = rows.withColumn("day", utc_date("received_at"))
    rest = [c for c in DELIVERED_COLUMNS if c not in AD_LINE_KEY and c not in ("received_at", "export_id")]
    best = F.max(F.struct("received_at", "export_id", *rest)).alias("b")
    per_day = rows.groupBy(*AD_LINE_KEY, "day").agg(best)
    w_line = Window.partitionBy(*AD_LINE_KEY).orderBy("day")
    cur = F.struct(F.col("b.xyz_campaign_id").alias("c"), F.col("b.impressions").alias("i"),
                   F.col("b.clicks").alias("k"), F.col("b.spent").cast("decimal(28,6)").alias("s"))
    changes = per_day.select(*AD_LINE_KEY, "day", cur.alias("new")).withColumn("old", F.lag("new").over(w_line))

    def event(version: str, sign: int):
        signed = [(F.col(f"{version}.{x}") * sign).alias(x) for x in "iks"]
        return F.struct(F.col(f"{version}.c").alias("c"), *signed, F.lit(sign).alias("n"))

    events = changes.select("ad_id", "day", F.inline(F.array(event("new", 1), event("old", -1)))).where(F.col("c").isNotNull())

    # Distinct ads: an ad counts for a campaign while it has at least one current line there.
    per_ad = events.groupBy("c", "ad_id", "day").agg(F.sum("n").alias("dn"))
    w_ad = Window.partitionBy("c", "ad_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    per_ad = per_ad.withColumn("after", F.sum("dn").over(w_ad)).withColumn("before", F.col("after") - F.col("dn"))
    ad_delta = per_ad.select("c", "day", ((F.col("after") > 0).cast("int") - (F.col("before") > 0).cast("int")).alias("da"))

    measures = events.groupBy("c", "day").agg(F.sum("i").alias("di"), F.sum("k").alias("dk"), F.sum("s").alias("ds"))
    ads = ad_delta.groupBy("c", "day").agg(F.sum("da").alias("da"))
    daily = measures.join(ads, ["c", "day"], "full").na.fill(0, ["di", "dk", "da"])
    w_c = Window.partitionBy("c").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    snap = daily.select(
        "c", "day",
        F.sum("da").over(w_c).alias("ads"),
        F.sum("di").over(w_c).alias("impressions"),
        F.sum("dk").over(w_c).alias("clicks"),
        F.sum(F.coalesce("ds", F.lit(0))).over(w_c).alias("spent"),
    )
    state = F.struct("ads", "impressions", "clicks", "spent")
    before = F.lag(state).over(Window.partitionBy("c").orderBy("day"))
    return snap.withColumn("before", before).where(~state.eqNullSafe(F.col("before"))).select(
        F.col("c").alias("xyz_campaign_id"),
        F.col("day").alias("valid_from"),
        F.col("ads").cast("long").alias("ads"),
        F.col("impressions").cast("long").alias("impressions"),
        F.col("clicks").cast("long").alias("clicks"),
        F.col("spent").cast("double").alias("spent"),
    )


def with_valid_to(versions: DataFrame) -> DataFrame:
    """``versions`` with ``valid_to``, the day the campaign's next version starts (null for the current one)."""
    end = F.lead("valid_from").over(Window.partitionBy("xyz_campaign_id").orderBy("valid_from"))
    return versions.select("xyz_campaign_id", "valid_from", end.alias("valid_to"), "ads", "impressions", "clicks", "spent")


def campaign_metrics_history(spark: SparkSession, source_dir: str, through: _dt.date | None = None) -> DataFrame:
    """Versioned campaign metrics after each arrival day, through the day ``through`` (default: the newest arrival).

    The history table, one per source folder, only grows: a run appends the
    versions that start after the last day it covers, which closes the ones
    before them, and records the day it has reached.  Rerunning a day adds nothing.
    """
    t = tables(spark, source_dir)
    rows = t.ad_logs if through is None else t.ad_logs.where(utc_date("received_at") <= F.lit(through))
    last = rows.agg(F.max(utc_date("received_at"))).first()[0]
    if last is None:
        return with_valid_to(version_starts(rows, t.export_manifest))
    st, table = store(spark), table_of("campaign_metrics_history", source_dir)
    covered = [_dt.date.fromisoformat(json.loads(b.note)["through"]) for b in st.batches(table)]
    if not covered or last > covered[-1]:
        new = version_starts(rows, t.export_manifest)
        st.append(table, new.where(F.col("valid_from") > F.lit(covered[-1])) if covered else new, {"through": str(last)})
    return with_valid_to(st.read_batches(table).where(F.col("valid_from") <= F.lit(last)))


class ExportLoader:
    """Append-only cleaned staging, loaded export by export in delivery order.

    Each run reads the ad logs once and appends the cleaned rows of the
    exports delivered after the last loaded one, as one committed batch per
    UTC delivery day.  A batch's commit records its exports and the new
    high-water mark (delivered_at in UTC microseconds, export_id).  A run that
    stops before its commit leaves nothing visible, so repeating it neither
    skips nor doubles an export.
    """

    def __init__(self, st: TableStore, table: str = "incremental_staging"):
        self.st = st
        self.table = table
        self._notes: list[dict] | None = None

    def _committed(self) -> list[dict]:
        """Notes of the committed batches, read from the durable log once, then kept up to date."""
        if self._notes is None:
            self._notes = [json.loads(b.note) for b in self.st.batches(self.table)]
        return self._notes

    def watermark(self):
        notes = self._committed()
        return notes[-1]["watermark"] if notes else None

    def loaded_exports(self) -> set[int]:
        return {e for n in self._committed() for e in n["exports"]}

    def run(self, ad_logs: DataFrame, manifest: DataFrame, until: _dt.datetime | None = None) -> int:
        """Load exports delivered after the high-water mark (and before ``until``); returns how many."""
        mark = self.watermark()
        listed = manifest.where(F.col("export_id").isNotNull() & F.col("delivered_at").isNotNull())
        todo = listed.groupBy("export_id").agg(F.min(F.unix_micros("delivered_at")).alias("at"))
        if until is not None:
            todo = todo.where(F.col("at") < F.unix_micros(F.lit(until)))
        if mark is not None:
            todo = todo.where((F.col("at") > mark[0]) | ((F.col("at") == mark[0]) & (F.col("export_id") > mark[1])))
        todo = todo.withColumn("_day", F.date_from_unix_date(F.expr("at div 86400000000").cast("int")).cast("string"))
        picked = todo.orderBy("at", "export_id").collect()
        if not picked:
            return 0
        notes: dict[str, dict] = {}
        for r in picked:
            note = notes.setdefault(r["_day"], {"exports": []})
            note["exports"].append(r.export_id)
            note["watermark"] = [r["at"], r.export_id]
        rows = clean(ad_logs.join(todo.select("export_id", "_day"), "export_id")).select(*ad_logs.columns, "_day")
        self.st.append_parts(self.table, rows, "_day", notes)
        self._committed().extend(notes.values())
        return len(picked)

    def read(self) -> DataFrame:
        return self.st.read_batches(self.table)


def incremental_export_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the exports that landed since the last run to the source folder's staging table and return it."""
    t = tables(spark, source_dir)
    loader = ExportLoader(store(spark), table_of("incremental_staging", source_dir))
    loader.run(t.ad_logs, t.export_manifest)
    if not loader.watermark():
        return clean(t.ad_logs.limit(0))
    return loader.read()


# Reference SQL (DuckDB).
BACKFILL_DAILY_PARTITIONS_SQL = f"""
SELECT xyz_campaign_id, report_date, CAST(count(DISTINCT ad_id) AS BIGINT) AS ads,
  CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
  {money_sum('spent')} AS spent, CAST(SUM(total_conversion) AS BIGINT) AS total_conversion,
  CAST(SUM(approved_conversion) AS BIGINT) AS approved_conversion,
  CAST(SUM(clicks) AS DOUBLE) / NULLIF(SUM(impressions), 0) AS ctr
FROM ({CURRENT_LINES}) GROUP BY xyz_campaign_id, report_date
"""

CAMPAIGN_METRICS_AS_OF_SQL = f"""
SELECT xyz_campaign_id, count(DISTINCT ad_id) AS ads, CAST(SUM(impressions) AS BIGINT) AS impressions,
  CAST(SUM(clicks) AS BIGINT) AS clicks, {money_sum('spent')} AS spent,
  CAST(SUM(approved_conversion) AS BIGINT) AS approved_conversion
FROM ({CURRENT_LINES.replace("FROM ad_logs", "FROM (SELECT * FROM ad_logs WHERE epoch_us(received_at) < (SELECT CAST((min(epoch_us(received_at)) + max(epoch_us(received_at))) / 2 AS BIGINT) FROM ad_logs))")})
WHERE xyz_campaign_id IS NOT NULL GROUP BY xyz_campaign_id
"""

INCREMENTAL_EXPORT_LOAD_SQL = CLEANED.replace("FROM ad_logs", "FROM (SELECT * FROM ad_logs WHERE export_id IN (SELECT export_id FROM export_manifest))")

# Brute force: rebuild the current lines for every arrival day, then keep the snapshots that change.
CAMPAIGN_METRICS_HISTORY_SQL = f"""
WITH c AS (SELECT *, CAST(received_at AS DATE) AS day FROM ({CLEANED})
           WHERE ad_id IS NOT NULL AND export_id IN (SELECT export_id FROM export_manifest)),
days AS (SELECT DISTINCT CAST(received_at AS DATE) AS d FROM ad_logs),
ranked AS (
  SELECT days.d, c.*, row_number() OVER (PARTITION BY days.d, c.ad_id, c.report_date
    ORDER BY c.received_at DESC, c.export_id DESC, c.xyz_campaign_id DESC NULLS LAST, c.fb_campaign_id DESC NULLS LAST,
      c.age DESC NULLS LAST, c.gender DESC NULLS LAST, c.interest DESC NULLS LAST, c.impressions DESC NULLS LAST,
      c.clicks DESC NULLS LAST, c.spent DESC NULLS LAST, c.total_conversion DESC NULLS LAST,
      c.approved_conversion DESC NULLS LAST) AS rn
  FROM days JOIN c ON c.day <= days.d),
snap AS (
  SELECT d, xyz_campaign_id, count(DISTINCT ad_id) AS ads, CAST(SUM(impressions) AS BIGINT) AS impressions,
    CAST(SUM(clicks) AS BIGINT) AS clicks, {money_sum('spent')} AS spent
  FROM ranked WHERE rn = 1 AND xyz_campaign_id IS NOT NULL GROUP BY d, xyz_campaign_id),
known AS (SELECT xyz_campaign_id, min(d) AS since FROM snap GROUP BY xyz_campaign_id),
filled AS (
  SELECT days.d, known.xyz_campaign_id, coalesce(ads, 0) AS ads, coalesce(impressions, 0) AS impressions,
    coalesce(clicks, 0) AS clicks, coalesce(spent, 0) AS spent
  FROM known JOIN days ON days.d >= since LEFT JOIN snap ON snap.d = days.d AND snap.xyz_campaign_id = known.xyz_campaign_id),
ch AS (
  SELECT *, lag(ads) OVER w AS pa, lag(impressions) OVER w AS pi, lag(clicks) OVER w AS pc, lag(spent) OVER w AS ps,
    row_number() OVER w AS k
  FROM filled WINDOW w AS (PARTITION BY xyz_campaign_id ORDER BY d)),
v AS (SELECT * FROM ch WHERE k = 1 OR ads <> pa OR impressions <> pi OR clicks <> pc OR spent <> ps)
SELECT xyz_campaign_id, d AS valid_from, lead(d) OVER (PARTITION BY xyz_campaign_id ORDER BY d) AS valid_to,
  ads, impressions, clicks, spent
FROM v
"""

"""Delivery-side jobs: re-deliveries, current ad lines, restatements and export bookkeeping."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.timeutil import delay_hours, utc_date
from adpulse.operators import versions as v
from adpulse.operators.cleaning import clean_ad_logs as clean
from adpulse.operators.joins import semi_join
from adpulse.operators.rollups import daily_campaign_metrics as daily_metrics
from adpulse.plans.common import store, table_of, tables
from adpulse.session import checkpointed
from adpulse.plans.sql_fragments import CURRENT_LINES, money_sum
from adpulse.sources.store import TableStore
from adpulse.schema import DELIVERED_COLUMNS

log = logging.getLogger("adpulse")


def current_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current cleaned version of every ad line (the merged staging table), computed in one pass."""
    t = tables(spark, source_dir)
    return v.current_ad_lines(t.ad_logs, t.export_manifest)


def drop_redelivered_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct delivered row once; restated versions, which differ, all stay."""
    return v.drop_redelivered(tables(spark, source_dir).ad_logs)


def latest_ad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently delivered version of each ad line, values as delivered."""
    return v.latest_versions(tables(spark, source_dir).ad_logs)


class StagingMerge:
    """Merged staging of cleaned ad lines, maintained export by export.

    The stored table is partitioned by report day.  Each ``apply`` merges
    the rows of the given exports into the days they touch: the stored rows
    of those days and the new cleaned rows are reduced to the latest version
    per ad line, and only those day partitions are replaced.  Days the
    exports do not touch are neither read nor rewritten.  The exports are
    recorded as applied only after the partitions are committed.  A stop
    between the two only means the exports are merged again on restart,
    which changes nothing: the merge keeps the greatest version per key, so
    re-applying an export is a no-op.
    """

    def __init__(self, st: TableStore, table: str = "merged_staging"):
        self.st = st
        self.table = table
        self.applied_table = f"{table}_applied_exports"

    def applied(self) -> DataFrame | None:
        if not self.st.batches(self.applied_table):
            return None
        return self.st.read_batches(self.applied_table)

    def pending(self, manifest: DataFrame) -> DataFrame:
        """Manifest exports not applied yet, in delivery order (ties by export id)."""
        todo = manifest.select("export_id", "delivered_at")
        done = self.applied()
        if done is not None:
            todo = todo.join(done.select("export_id"), "export_id", "left_anti")
        return todo.orderBy("delivered_at", "export_id")

    def apply(self, ad_logs: DataFrame, exports: DataFrame) -> DataFrame:
        """Merge the rows of ``exports`` (a frame with ``export_id``) into the table."""
        new_rows = v.latest_versions(clean(semi_join(ad_logs, exports, "export_id"))).transform(checkpointed)
        days = [str(r.report_date) for r in new_rows.select("report_date").distinct().collect()]
        merged = new_rows
        if days and self.st.exists(self.table):
            merged = v.latest_versions(self.st.read_partitions(self.table, days).unionByName(new_rows))
        if days:
            counts = self.st.replace_partitions(self.table, merged.select(*DELIVERED_COLUMNS), "report_date", days)
            log.info("merged exports into %s: %d ad lines in %d report days", self.table, sum(counts.values()), len(days))
        self.st.append(self.applied_table, exports.select("export_id").distinct(), {"days": len(days)})
        return self.read() if self.st.exists(self.table) else merged.select(*DELIVERED_COLUMNS)

    def read(self) -> DataFrame:
        return self.st.read_partitions(self.table).select(*DELIVERED_COLUMNS)

    def apply_pending(self, ad_logs: DataFrame, manifest: DataFrame) -> DataFrame:
        """Merge the exports not applied yet; without any, the table stays as it is."""
        pending = self.pending(manifest)
        if self.st.exists(self.table) and pending.isEmpty():
            return self.read()
        return self.apply(ad_logs, pending)


def upsert_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every landed export into the stored staging table and return the table.

    The table is kept between runs, one per source folder, so a run applies
    only the exports that earlier runs did not; exports missing from the
    manifest are never applied.
    """
    t = tables(spark, source_dir)
    merge = StagingMerge(store(spark), table_of("merged_staging", source_dir))
    return merge.apply_pending(t.ad_logs, t.export_manifest)


def daily_campaign_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and report day over current ad lines: ads, sums and click-through rate."""
    return daily_metrics(current_lines(spark, source_dir))


def restatement_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """For ad lines delivered in several versions: latest minus first, measure by measure."""
    return v.restatement_deltas(tables(spark, source_dir).ad_logs)


def export_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest against delivered rows: rows, distinct rows and report-day mismatches per export."""
    t = tables(spark, source_dir)
    manifest = t.export_manifest.select("export_id", "kind", F.col("report_date").alias("_m_date"))
    rows = t.ad_logs.join(manifest.select("export_id", "_m_date"), "export_id", "left")
    per_export = rows.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*DELIVERED_COLUMNS)).alias("distinct_rows"),
        F.count_if(F.col("report_date") != F.col("_m_date")).alias("_mismatch"),
    )
    joined = manifest.join(per_export, "export_id", "full")
    listed = F.col("_m_date").isNotNull()
    return joined.select(
        "export_id",
        listed.alias("in_manifest"),
        "kind",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        F.when(listed, F.coalesce("_mismatch", F.lit(0))).alias("date_mismatches"),
    )


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report day: rows on time (delay at most one day), rows late, and the longest delay."""
    ad_logs = tables(spark, source_dir).ad_logs
    delay = F.datediff(utc_date("received_at"), F.col("report_date"))
    return (
        ad_logs.select("report_date", delay.alias("d"))
        .groupBy("report_date")
        .agg(
            F.count_if(F.col("d") <= 1).alias("on_time_rows"),
            F.count_if(F.col("d") > 1).alias("late_rows"),
            F.max("d").cast("int").alias("max_delay_days"),
        )
    )


def delivery_latency_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery delay in hours per export kind.

    ``percentile_approx`` merges mergeable quantile summaries, so each kind is
    summarised map-side; the rank error is at most rows / ``accuracy``.
    """
    t = tables(spark, source_dir)
    kinds = t.export_manifest.select("export_id", "kind")
    rows = t.ad_logs.join(kinds, "export_id", "inner").select("kind", delay_hours("received_at", "report_date").alias("h"))
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "kind", "rows", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours")
    )


def orphan_campaign_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign ids in delivered rows that the campaigns table does not know."""
    t = tables(spark, source_dir)
    known = t.campaigns.select("xyz_campaign_id")
    unknown = t.ad_logs.where(F.col("xyz_campaign_id").isNotNull()).join(known, "xyz_campaign_id", "left_anti")
    return unknown.groupBy("xyz_campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ad_id").alias("ads"),
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
    )


def unknown_interest_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interest codes in delivered rows that the interest taxonomy lacks."""
    t = tables(spark, source_dir)
    known = t.interest_taxonomy.select("interest")
    unknown = t.ad_logs.where(F.col("interest").isNotNull()).join(known, "interest", "left_anti")
    return unknown.groupBy("interest").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("xyz_campaign_id").alias("campaigns")
    )


def fb_campaign_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform campaign ids filed under more than one advertiser campaign."""
    rows = tables(spark, source_dir).ad_logs.where(F.col("fb_campaign_id").isNotNull() & F.col("xyz_campaign_id").isNotNull())
    agg = rows.groupBy("fb_campaign_id").agg(
        F.array_sort(F.collect_set("xyz_campaign_id")).alias("xyz_campaign_ids"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.where(F.size("xyz_campaign_ids") >= 2).select(
        "fb_campaign_id", F.size("xyz_campaign_ids").cast("long").alias("campaigns"), "xyz_campaign_ids", "rows"
    )


def ad_id_campaign_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad ids that occur under more than one advertiser campaign, with their report days."""
    rows = tables(spark, source_dir).ad_logs.where(F.col("ad_id").isNotNull() & F.col("xyz_campaign_id").isNotNull())
    agg = rows.groupBy("ad_id").agg(
        F.array_sort(F.collect_set("xyz_campaign_id")).alias("xyz_campaign_ids"),
        F.array_sort(F.collect_set("report_date")).alias("report_dates"),
    )
    return agg.where(F.size("xyz_campaign_ids") >= 2)


def redelivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export: its rows, those that repeat another of its rows exactly, and their share."""
    copies = tables(spark, source_dir).ad_logs.groupBy(*DELIVERED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_export = copies.groupBy("export_id").agg(F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("redelivered_rows"))
    return per_export.withColumn("redelivered_share", F.col("redelivered_rows") / F.col("rows"))


def missing_days(ad_logs: DataFrame, manifest: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign, each unbroken run of in-flight days without a delivered row.

    A campaign is expected from its start or the first report day delivered at all, whichever is later, to its end or
    the last report day.  Only delivered days are sorted; a run shows as a jump between two of them, or to the edges of
    the flight.  ``export_days`` counts the run's days that some export covered.
    """
    span = ad_logs.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last")).first()
    first, last = (F.lit(span[c]).cast("date") for c in ("first", "last"))
    flights = campaigns.select("xyz_campaign_id", F.greatest("start_date", first).alias("from"), F.least("end_date", last).alias("to"))
    flights = flights.where("from <= to").where(first.isNotNull())
    delivered = ad_logs.select("xyz_campaign_id", F.col("report_date").alias("day")).distinct()
    inside = delivered.join(flights, "xyz_campaign_id").where("day between from and to").select("xyz_campaign_id", "day")
    edges = flights.select("xyz_campaign_id", F.explode(F.array(F.date_sub("from", 1), F.date_add("to", 1))).alias("day"))
    previous = F.lag("day").over(Window.partitionBy("xyz_campaign_id").orderBy("day"))
    jumps = inside.union(edges).withColumn("previous", previous).where("datediff(day, previous) > 1")
    runs = jumps.select("xyz_campaign_id", F.date_add("previous", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"))

    # Covered days up to each calendar day: a run's own are the difference between its ends.
    calendar = ad_logs.sparkSession.range(1).select(F.explode(F.sequence(F.date_sub(first, 1), last)).alias("day"))
    covered = manifest.select(F.col("report_date").alias("day")).distinct().withColumn("covered", F.lit(1))
    so_far = F.count("covered").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    counted = calendar.join(covered, "day", "left").select("day", so_far.alias("so_far"))
    until = counted.select(F.col("day").alias("last_day"), F.col("so_far").alias("until"))
    before = counted.select(F.date_add("day", 1).alias("first_day"), F.col("so_far").alias("before"))
    return runs.join(until, "last_day").join(before, "first_day").select(
        "xyz_campaign_id",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("days"),
        (F.col("until") - F.col("before")).cast("int").alias("export_days"),
    )


def delivery_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-flight days for which a campaign delivered nothing, and how many of them some export covered."""
    t = tables(spark, source_dir)
    return missing_days(t.ad_logs, t.export_manifest, t.campaigns)


# Reference SQL (DuckDB).
DROP_REDELIVERED_ROWS_SQL = "SELECT DISTINCT * FROM ad_logs"
LATEST_AD_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ad_id, report_date
    ORDER BY received_at DESC, export_id DESC, xyz_campaign_id DESC NULLS LAST, fb_campaign_id DESC NULLS LAST,
      age DESC NULLS LAST, gender DESC NULLS LAST, interest DESC NULLS LAST, impressions DESC NULLS LAST,
      clicks DESC NULLS LAST, spent DESC NULLS LAST, total_conversion DESC NULLS LAST,
      approved_conversion DESC NULLS LAST) AS rn
  FROM ad_logs WHERE ad_id IS NOT NULL
) WHERE rn = 1
"""
UPSERT_STAGING_SQL = CURRENT_LINES
DAILY_CAMPAIGN_METRICS_SQL = f"""
SELECT xyz_campaign_id, report_date, CAST(count(DISTINCT ad_id) AS BIGINT) AS ads,
  CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
  {money_sum('spent')} AS spent, CAST(SUM(total_conversion) AS BIGINT) AS total_conversion,
  CAST(SUM(approved_conversion) AS BIGINT) AS approved_conversion,
  CAST(SUM(clicks) AS DOUBLE) / NULLIF(SUM(impressions), 0) AS ctr
FROM ({CURRENT_LINES}) GROUP BY xyz_campaign_id, report_date
"""
EXPORT_RECONCILIATION_SQL = """
WITH m AS (SELECT export_id, kind, report_date FROM export_manifest),
r AS (
  SELECT a.export_id, count(*) AS rows, count(DISTINCT a) AS distinct_rows,
    count(*) FILTER (WHERE a.report_date <> m.report_date) AS mism
  FROM ad_logs a LEFT JOIN m USING (export_id) GROUP BY a.export_id)
SELECT coalesce(m.export_id, r.export_id) AS export_id, m.export_id IS NOT NULL AS in_manifest, m.kind,
  CAST(coalesce(r.rows, 0) AS BIGINT) AS rows, CAST(coalesce(r.distinct_rows, 0) AS BIGINT) AS distinct_rows,
  CASE WHEN m.export_id IS NOT NULL THEN CAST(coalesce(r.mism, 0) AS BIGINT) END AS date_mismatches
FROM m FULL JOIN r ON m.export_id = r.export_id
"""
LATE_DELIVERY_REPORT_SQL = """
SELECT report_date, count(*) FILTER (WHERE d <= 1) AS on_time_rows, count(*) FILTER (WHERE d > 1) AS late_rows,
  CAST(max(d) AS INTEGER) AS max_delay_days
FROM (SELECT report_date, date_diff('day', report_date, CAST(received_at AS DATE)) AS d FROM ad_logs)
GROUP BY report_date
"""
ORPHAN_CAMPAIGN_REFS_SQL = """
SELECT xyz_campaign_id, count(*) AS rows, count(DISTINCT ad_id) AS ads,
  min(report_date) AS first_report_date, max(report_date) AS last_report_date
FROM ad_logs WHERE xyz_campaign_id IS NOT NULL
  AND xyz_campaign_id NOT IN (SELECT xyz_campaign_id FROM campaigns)
GROUP BY xyz_campaign_id
"""
UNKNOWN_INTEREST_CODES_SQL = """
SELECT interest, count(*) AS rows, count(DISTINCT xyz_campaign_id) AS campaigns
FROM ad_logs WHERE interest IS NOT NULL AND interest NOT IN (SELECT interest FROM interest_taxonomy)
GROUP BY interest
"""
FB_CAMPAIGN_CONFLICTS_SQL = """
SELECT fb_campaign_id, CAST(count(DISTINCT xyz_campaign_id) AS BIGINT) AS campaigns,
  list_sort(list_distinct(list(xyz_campaign_id))) AS xyz_campaign_ids, count(*) AS rows
FROM ad_logs WHERE fb_campaign_id IS NOT NULL AND xyz_campaign_id IS NOT NULL
GROUP BY fb_campaign_id HAVING count(DISTINCT xyz_campaign_id) >= 2
"""
AD_ID_CAMPAIGN_CONFLICTS_SQL = """
SELECT ad_id, list_sort(list_distinct(list(xyz_campaign_id))) AS xyz_campaign_ids,
  list_sort(list_distinct(list(report_date))) AS report_dates
FROM ad_logs WHERE ad_id IS NOT NULL AND xyz_campaign_id IS NOT NULL
GROUP BY ad_id HAVING count(DISTINCT xyz_campaign_id) >= 2
"""
_VERSION_ORDER = """received_at {d}, export_id {d}, xyz_campaign_id {d} {n}, fb_campaign_id {d} {n}, age {d} {n},
      gender {d} {n}, interest {d} {n}, impressions {d} {n}, clicks {d} {n}, spent {d} {n}, total_conversion {d} {n},
      approved_conversion {d} {n}"""
RESTATEMENT_DELTAS_SQL = f"""
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY ad_id, report_date ORDER BY {_VERSION_ORDER.format(d='ASC', n='NULLS FIRST')}) AS rf,
    row_number() OVER (PARTITION BY ad_id, report_date ORDER BY {_VERSION_ORDER.format(d='DESC', n='NULLS LAST')}) AS rl,
    count(DISTINCT (ad_id, xyz_campaign_id, fb_campaign_id, age, gender, interest, impressions, clicks, spent,
                    total_conversion, approved_conversion)) OVER (PARTITION BY ad_id, report_date) AS versions
  FROM ad_logs WHERE ad_id IS NOT NULL)
SELECT f.ad_id, f.report_date, CAST(f.versions AS BIGINT) AS versions, f.export_id AS first_export_id,
  l.export_id AS last_export_id, l.impressions - f.impressions AS delta_impressions,
  l.clicks - f.clicks AS delta_clicks, l.spent - f.spent AS delta_spent,
  l.total_conversion - f.total_conversion AS delta_total_conversion,
  l.approved_conversion - f.approved_conversion AS delta_approved_conversion
FROM r f JOIN r l ON f.ad_id = l.ad_id AND f.report_date = l.report_date AND f.rf = 1 AND l.rl = 1
WHERE f.versions >= 2
"""
REDELIVERY_REPORT_SQL = """
SELECT export_id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS redelivered_rows, sum(n - 1) / sum(n) AS redelivered_share
FROM (SELECT *, count(*) AS n FROM ad_logs GROUP BY ALL) GROUP BY export_id
"""
DELIVERY_GAPS_SQL = """
WITH span AS (SELECT min(report_date) AS lo, max(report_date) AS hi FROM ad_logs),
days AS (
  SELECT xyz_campaign_id, CAST(unnest(generate_series(greatest(start_date, lo), least(coalesce(end_date, hi), hi), INTERVAL 1 DAY)) AS DATE) AS day
  FROM campaigns, span),
missing AS (
  SELECT *, date_diff('day', DATE '2000-01-01', day) - row_number() OVER (PARTITION BY xyz_campaign_id ORDER BY day) AS run
  FROM days WHERE (xyz_campaign_id, day) NOT IN (SELECT (xyz_campaign_id, report_date) FROM ad_logs WHERE xyz_campaign_id IS NOT NULL))
SELECT xyz_campaign_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
  CAST(count(*) FILTER (WHERE day IN (SELECT report_date FROM export_manifest)) AS INTEGER) AS export_days
FROM missing GROUP BY xyz_campaign_id, run
"""

"""What later deliveries change: bookings by month known, and the effect of each restatement.

Both reports follow every ad line through its versions.  Versions of one line
meet once, in one shuffle by its key; a line has few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.timeutil import utc_date
from adpulse.operators.cleaning import clean_ad_logs as clean
from adpulse.operators.versions import ORDER_COLUMNS, in_manifest
from adpulse.plans.common import tables
from adpulse.plans.sql_fragments import CLEANED
from adpulse.schema import AD_LINE_KEY, DELIVERED_COLUMNS, MEASURES

#: Columns of a version after its key, in the order that ranks versions.
RANKED = [*ORDER_COLUMNS, *[c for c in DELIVERED_COLUMNS if c not in AD_LINE_KEY and c not in ORDER_COLUMNS]]


def best_versions(ad_logs: DataFrame, manifest: DataFrame, per: str, value: Column) -> DataFrame:
    """Per ad line and ``per`` (a name for ``value``) the cleaned row that ranks highest, as struct ``version``."""
    rows = clean(in_manifest(ad_logs, manifest)).where(F.col("ad_id").isNotNull()).withColumn(per, value)
    return rows.repartition(*AD_LINE_KEY).groupBy(*AD_LINE_KEY, per).agg(F.max(F.struct(*RANKED)).alias("version"))


def money(amount: Column) -> Column:
    """An amount rounded half away from zero to six places, for exact sums."""
    return amount.cast("decimal(28,6)")


def spend_ledger(ad_logs: DataFrame, manifest: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend per advertiser, booked in the month it became known.

    One row per month of arrival and advertiser.  ``booked_current`` and ``booked_earlier`` say how much the month's
    deliveries changed the advertiser's spend, on report days of that month or later and on earlier ones; ``balance`` is
    the spend known at its end.  A line that moves to another advertiser is booked out of the old one.  Spend of unknown
    campaigns belongs to a null advertiser.  Later deliveries never change the rows of earlier months.
    """
    month = F.trunc(utc_date("received_at"), "month")
    history = Window.partitionBy(*AD_LINE_KEY).orderBy("month")
    lines = best_versions(ad_logs, manifest, "month", month).withColumn("before", F.lag("version").over(history))
    entries = F.array(
        F.struct(F.col("version.xyz_campaign_id").alias("campaign"), money(F.col("version.spent")).alias("amount")),
        F.struct(F.col("before.xyz_campaign_id").alias("campaign"), (-money(F.col("before.spent"))).cast("decimal(28,6)").alias("amount")),
    )
    current = F.col("report_date") >= F.col("month")
    booked = lines.select("month", current.alias("current"), F.inline(entries)).where("amount is not null")
    booked = booked.groupBy("month", "campaign", "current").agg(F.sum("amount").alias("amount"))

    owner = campaigns.groupBy(F.col("xyz_campaign_id").alias("campaign")).agg(F.min("advertiser").alias("advertiser"))
    by_advertiser = booked.join(owner, "campaign", "left").groupBy("month", "advertiser").agg(
        F.sum(F.when(F.col("current"), F.col("amount"))).alias("booked_current"), F.sum(F.when(~F.col("current"), F.col("amount"))).alias("booked_earlier")
    )
    # Every advertiser has a row in every month: empty entries fill the months in which nothing was booked.
    nothing = F.lit(0).cast("decimal(28,6)")
    span = ad_logs.agg(F.min(month).alias("first"), F.max(month).alias("last")).first()
    months = F.explode(F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"), F.expr("interval 1 month"))).alias("month")
    advertisers = campaigns.select("advertiser").union(campaigns.sparkSession.createDataFrame([(None,)], "advertiser string")).distinct()
    filled = by_advertiser.unionByName(advertisers.select(months, "advertiser", nothing.alias("booked_current"), nothing.alias("booked_earlier")))
    total = filled.groupBy("month", "advertiser").agg(*[F.coalesce(F.sum(c), nothing).cast("decimal(28,6)").alias(c) for c in ("booked_current", "booked_earlier")])
    so_far = Window.partitionBy("advertiser").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("booked_current") + F.col("booked_earlier")).over(so_far).cast("decimal(28,6)")
    return total.select("month", "advertiser", "booked_current", "booked_earlier", balance.alias("balance"))


def restated_totals(ad_logs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per restatement export and campaign: how merging the export moved the campaign's totals.

    Exports are merged in order of delivery, ties by id, which isn't the order in which their rows arrived: a row only
    replaces a stored one that it outranks.  ``lines`` counts the ad lines that the merge inserted or replaced and
    ``new_lines`` the inserted ones.  A line that changes campaign counts in both campaigns.
    """
    exports = manifest.groupBy("export_id").agg(F.max(F.struct("delivered_at", "kind")).alias("export"))
    merged = best_versions(ad_logs, manifest, "merged_export", F.col("export_id"))
    merged = merged.join(exports, F.col("merged_export") == F.col("export_id")).drop("export_id")
    order = Window.partitionBy(*AD_LINE_KEY).orderBy("export.delivered_at", "merged_export")
    stored = F.max("version").over(order.rowsBetween(Window.unboundedPreceding, -1))
    touched = merged.withColumn("stored", stored).where("stored is null or version > stored").where("export.kind = 'restatement'")

    new_line = F.col("stored").isNull()

    def entry(side: str, *amounts: Column) -> Column:
        values = [a.alias(f"delta_{m}") for m, a in zip(MEASURES, amounts, strict=True)]
        return F.struct(F.col(f"{side}.xyz_campaign_id").alias("xyz_campaign_id"), *values)

    def amount(side: str, m: str) -> Column:
        return F.coalesce(money(F.col(f"{side}.{m}")) if m == "spent" else F.col(f"{side}.{m}"), F.lit(0))

    stays = new_line | F.col("version.xyz_campaign_id").eqNullSafe(F.col("stored.xyz_campaign_id"))
    entries = F.when(stays, F.array(entry("version", *[amount("version", m) - amount("stored", m) for m in MEASURES]))).otherwise(
        F.array(entry("version", *[amount("version", m) - F.lit(0) for m in MEASURES]), entry("stored", *[F.lit(0) - amount("stored", m) for m in MEASURES]))
    )
    moved = touched.select(F.col("merged_export").alias("export_id"), new_line.cast("long").alias("new"), F.inline(entries))
    deltas = [F.sum(f"delta_{m}").cast("decimal(28,6)" if m == "spent" else "long").alias(f"delta_{m}") for m in MEASURES]
    return moved.groupBy("export_id", "xyz_campaign_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("new").alias("new_lines"), *deltas)


def advertiser_spend_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each advertiser's spend booked in the month it became known; closed months never change."""
    t = tables(spark, source_dir)
    return spend_ledger(t.ad_logs, t.export_manifest, t.campaigns)


def restatement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each restatement export moved each campaign's totals against the versions it replaced."""
    t = tables(spark, source_dir)
    return restated_totals(t.ad_logs, t.export_manifest)


# Reference SQL (DuckDB).
_MERGED = f"SELECT * FROM ({CLEANED}) WHERE ad_id IS NOT NULL AND export_id IN (SELECT export_id FROM export_manifest)"
_RANK = ", ".join(f"{c} NULLS FIRST" for c in RANKED)
ADVERTISER_SPEND_LEDGER_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM ad_logs),
known AS (
  SELECT month, ad_id, report_date, xyz_campaign_id, CAST(spent AS DECIMAL(28,6)) AS spent FROM (
    SELECT m.month, c.*, row_number() OVER (PARTITION BY m.month, ad_id, report_date ORDER BY {_RANK.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS rn
    FROM months m JOIN ({_MERGED}) c ON c.received_at < m.month + INTERVAL 1 MONTH) WHERE rn = 1),
owned AS (SELECT k.*, advertiser FROM known k LEFT JOIN campaigns USING (xyz_campaign_id)),
sides AS (
  SELECT month, advertiser, spent, report_date, spent AS balance FROM owned
  UNION ALL SELECT CAST(month + INTERVAL 1 MONTH AS DATE), advertiser, -spent, report_date, 0 FROM owned),
grid AS (SELECT month, advertiser FROM months, (SELECT DISTINCT advertiser FROM campaigns UNION SELECT NULL))
SELECT g.month, g.advertiser,
  CAST(coalesce(sum(s.spent) FILTER (WHERE s.report_date >= g.month), 0) AS DECIMAL(28,6)) AS booked_current,
  CAST(coalesce(sum(s.spent) FILTER (WHERE s.report_date < g.month), 0) AS DECIMAL(28,6)) AS booked_earlier,
  CAST(coalesce(sum(s.balance), 0) AS DECIMAL(28,6)) AS balance
FROM grid g LEFT JOIN sides s ON s.month = g.month AND s.advertiser IS NOT DISTINCT FROM g.advertiser
GROUP BY g.month, g.advertiser
"""
_DELTAS = ", ".join(
    f"CAST(sum(sign * {'CAST(spent AS DECIMAL(28,6))' if m == 'spent' else m}) AS {'DECIMAL(28,6)' if m == 'spent' else 'BIGINT'}) AS delta_{m}" for m in MEASURES
)
RESTATEMENT_IMPACT_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id, report_date ORDER BY {_RANK}) AS place FROM (SELECT DISTINCT * FROM ({_MERGED}))),
best AS (
  SELECT ad_id, report_date, export_id, max(place) AS place FROM ranked GROUP BY ALL),
steps AS (
  SELECT b.*, m.kind, max(place) OVER (PARTITION BY ad_id, b.report_date ORDER BY m.delivered_at, b.export_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
  FROM best b JOIN export_manifest m USING (export_id)),
touched AS (SELECT * FROM steps WHERE kind = 'restatement' AND (stored IS NULL OR place > stored)),
sides AS (
  SELECT t.export_id AS merged, t.stored, r.*, 1 AS sign FROM touched t JOIN ranked r ON (t.ad_id, t.report_date, t.place) = (r.ad_id, r.report_date, r.place)
  UNION ALL SELECT t.export_id, t.stored, r.*, -1 FROM touched t JOIN ranked r ON (t.ad_id, t.report_date, t.stored) = (r.ad_id, r.report_date, r.place))
SELECT merged AS export_id, xyz_campaign_id, count(DISTINCT (ad_id, report_date)) AS lines,
  count(*) FILTER (WHERE stored IS NULL) AS new_lines, {_DELTAS}
FROM sides GROUP BY merged, xyz_campaign_id
"""

"""Streaming jobs: running totals, daily spend with late rows, de-duplication,
per-export quality, hourly arrivals, latest-version upserts and budget alerts."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.text import strip_ws
from adpulse.operators import versions as v
from adpulse.operators.cleaning import all_empty, any_negative, clean_ad_logs as clean
from adpulse.schema import ACCEPTED_GENDERS, DELIVERED_COLUMNS
from adpulse.sources.store import TableStore

# A report day with more rows than this is merged by several tasks.
ROWS_PER_TASK = 500_000


def _batch_done(st: TableStore, table: str, batch_id: int) -> bool:
    """True when ``batch_id`` was already appended to ``table`` (a replayed micro-batch)."""
    return any(json.loads(b.note).get("batch_id") == batch_id for b in st.batches(table))


def upsert_by_key(st: TableStore, table: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``updates`` (NULL keys match NULL), insert the rest.

    Idempotent: applying the same updates twice gives the same table.
    """
    # Stored first: the merge reads the updates twice, and each read would compute a stream's state anew.
    updates = merged = updates.persist()
    if st.exists(table):
        old = st.read(table)
        kept = old.join(updates.select(*keys), [old[k].eqNullSafe(updates[k]) for k in keys], "left_anti")
        merged = kept.unionByName(updates)
    st.replace(table, merged.repartition(max(1, int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    updates.unpersist()


def _start(df: DataFrame, name: str, checkpoint: str, handler, mode: str = "update") -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


def campaign_totals(rows: DataFrame, st: TableStore, checkpoint: str, table: str = "stream_campaign_totals") -> StreamingQuery:
    """Running per-campaign totals of cleaned rows (NULL campaign its own row).

    A streaming aggregation keeps the totals in checkpointed state; each
    micro-batch upserts the campaigns it changed.
    """
    agg = clean(rows).groupBy("xyz_campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum(F.col("spent").cast("decimal(28,6)")).alias("_spent"),
        F.sum("total_conversion").alias("total_conversion"),
        F.sum("approved_conversion").alias("total_approved_conversion"),
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "xyz_campaign_id", "rows", "total_impressions", "total_clicks",
            F.col("_spent").cast("double").alias("total_spent"), "total_conversion", "total_approved_conversion",
        )
        upsert_by_key(st, table, out, ["xyz_campaign_id"])

    return _start(agg, table, checkpoint, handler)


def daily_spend(
    rows: DataFrame, st: TableStore, checkpoint: str, table: str = "stream_daily_spend", close_after_days: int = 7
) -> StreamingQuery:
    """Daily delivery totals per report day; rows arriving after the day closed go to a late table.

    A day closes ``close_after_days`` days after it ends: a cleaned row is on
    time when received before ``report_date + close_after_days + 1`` days at
    00:00 UTC.  Totals count on-time rows; ``late_rows`` counts the others,
    which are also appended to ``<table>_late``.  Once the newest arrival
    passes a day's close, the day's row is appended to ``<table>_closed``
    exactly once.
    """
    cleaned = clean(rows)
    close = F.unix_date("report_date").cast("long") * 86_400_000_000 + (close_after_days + 1) * 86_400_000_000
    tagged = cleaned.withColumn("_late", F.unix_micros("received_at") >= close)
    on = ~F.col("_late")
    late_table, closed_table = f"{table}_late", f"{table}_closed"

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        if not _batch_done(st, late_table, batch_id):
            st.append(late_table, batch.where(F.col("_late")).drop("_late"), {"batch_id": batch_id})
        done = st.current_note(table).get("batch_id", -1) >= batch_id if st.exists(table) else False
        if not done:
            day = batch.groupBy("report_date").agg(
                F.count_if(on).alias("rows"),
                F.sum(F.when(on, F.col("impressions")).otherwise(0)).alias("impressions"),
                F.sum(F.when(on, F.col("clicks")).otherwise(0)).alias("clicks"),
                F.sum(F.when(on, F.col("spent").cast("decimal(28,6)")).otherwise(0)).alias("spent"),
                F.count_if(F.col("_late")).alias("late_rows"),
                F.max("received_at").alias("last_received_at"),
            )
            if st.exists(table):
                old = st.read(table).withColumn("spent", F.col("spent").cast("decimal(28,6)"))
                day = old.unionByName(day).groupBy("report_date").agg(
                    F.sum("rows").alias("rows"), F.sum("impressions").alias("impressions"),
                    F.sum("clicks").alias("clicks"), F.sum("spent").alias("spent"),
                    F.sum("late_rows").alias("late_rows"), F.max("last_received_at").alias("last_received_at"),
                )
            merged = day.select("report_date", "rows", "impressions", "clicks",
                                F.col("spent").cast("double").alias("spent"), "late_rows", "last_received_at")
            # The batch id travels in the same commit as the totals, so a replay is skipped.
            st.replace(table, merged.coalesce(1), note={"batch_id": batch_id})
        if not _batch_done(st, closed_table, batch_id):
            totals = st.read(table)
            newest = totals.agg(F.max("last_received_at")).collect()[0][0]
            closes = F.timestamp_micros(F.unix_date("report_date").cast("long") * 86_400_000_000 + (close_after_days + 1) * 86_400_000_000)
            closed = totals.where(F.lit(newest) >= closes) if newest is not None else totals.limit(0)
            if st.batches(closed_table):
                closed = closed.join(st.read_batches(closed_table).select("report_date"), "report_date", "left_anti")
            st.append(closed_table, closed.drop("last_received_at"), {"batch_id": batch_id})
        batch.unpersist()

    return _start(tagged, table, checkpoint, handler, mode="append")


def daily_spend_rows(st: TableStore, table: str = "stream_daily_spend") -> DataFrame:
    """Current per-day totals of the daily-spend stream (closed and still open days)."""
    return st.read(table).drop("last_received_at")


def dedup_rows(rows: DataFrame, st: TableStore, checkpoint: str, table: str = "stream_dedup_ad_lines") -> StreamingQuery:
    """Drop exact re-deliveries (identical in all columns) before anything downstream sees them.

    Re-deliveries share ``received_at``, so the de-duplication state is kept
    for one day of event time behind the watermark and then dropped.
    """
    deduped = rows.withWatermark("received_at", "1 day").dropDuplicatesWithinWatermark(list(DELIVERED_COLUMNS))

    def handler(batch: DataFrame, batch_id: int) -> None:
        if not _batch_done(st, table, batch_id):
            st.append(table, batch.select(*DELIVERED_COLUMNS), {"batch_id": batch_id})

    return _start(deduped, table, checkpoint, handler, mode="append")


def export_quality(rows: DataFrame, st: TableStore, checkpoint: str, table: str = "stream_export_quality") -> StreamingQuery:
    """Per arriving export: rows and row-level quality failures, upserted as they change."""
    g = F.lower(strip_ws(F.col("gender")))
    empty = all_empty(rows)
    agg = rows.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(empty).alias("all_empty"),
        F.count_if(any_negative(rows)).alias("negative_rows"),
        F.count_if(F.col("ad_id").isNull()).alias("missing_id"),
        F.count_if(~empty & (g.isNull() | ~g.isin(*ACCEPTED_GENDERS))).alias("bad_gender"),
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(st, table, batch, ["export_id"])

    return _start(agg, table, checkpoint, handler)


def hourly_arrivals(rows: DataFrame, st: TableStore, checkpoint: str, table: str = "stream_hourly_arrivals") -> StreamingQuery:
    """Rows, distinct exports and valid impressions per one-hour arrival window (UTC hours)."""
    agg = rows.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("export_id").alias("_exports"),
        F.sum(F.when(F.col("impressions") >= 0, F.col("impressions")).otherwise(0)).alias("impressions"),
    )
    out = agg.select(F.col("w.start").alias("window_start"), "rows", F.size("_exports").cast("long").alias("exports"), "impressions")

    def handler(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(st, table, batch, ["window_start"])

    return _start(out, table, checkpoint, handler)


def upsert_latest(rows: DataFrame, st: TableStore, checkpoint: str, table: str = "stream_upsert_latest") -> StreamingQuery:
    """Keep the latest cleaned version of each ad line by upserting every micro-batch.

    The stored table is partitioned by report day; a micro-batch rewrites
    only the days it touches, merging stored and new rows with the same
    latest-version rule as the batch jobs (so replaying a batch is a no-op).
    """
    cleaned = clean(rows).where(F.col("ad_id").isNotNull())

    def handler(batch: DataFrame, batch_id: int) -> None:
        merged = batch.select(*DELIVERED_COLUMNS)
        sizes = {str(r.report_date): r["count"] for r in merged.where(F.col("report_date").isNotNull()).groupBy("report_date").count().collect()}
        if not sizes:
            return
        days = list(sizes)
        if st.exists(table):
            for day in st.entries(table):
                if day.part in sizes:
                    sizes[day.part] += day.rows
            merged = st.read_partitions(table, days).unionByName(merged)
        # Stored and new rows meet in one shuffle, by day, and are written where they meet.
        latest = v.latest_versions(merged, day_shares=math.ceil(max(sizes.values()) / ROWS_PER_TASK))
        st.replace_partitions(table, latest, "report_date", days, clustered=True)

    return _start(cleaned, table, checkpoint, handler, mode="append")


# When and at which total a campaign-day passed its budget, and the micro-batch that showed it.
ALERT = "struct<crossed_at: timestamp, spent_at_crossing: decimal(38,6), daily_budget: double, batch_id: bigint>"


def _alerts_with(known: DataFrame | None, batch: DataFrame, batch_id: int) -> DataFrame:
    """Per campaign and report day: its total with the spend of ``batch`` added, and where that first passed the budget.

    An earlier total enters as an amount before the batch's first instant, so one shuffle and one sorted running sum serve both.
    """
    key = ["xyz_campaign_id", "report_date"]
    amounts = batch.select(*key, "daily_budget", "received_at", F.col("spent").cast("decimal(28,6)").alias("amount"), F.lit(None).cast(ALERT).alias("alert"))
    if known is not None:
        amounts = amounts.unionByName(known.select(*key, "daily_budget", F.lit(None).cast("timestamp").alias("received_at"), F.col("total").alias("amount"), "alert"))
    instants = amounts.repartition(*key).groupBy(*key, "received_at").agg(
        F.sum("amount").cast("decimal(38,6)").alias("amount"), F.max("daily_budget").alias("daily_budget"), F.max("alert").alias("alert")
    )
    so_far = F.sum("amount").over(Window.partitionBy(*key).orderBy("received_at").rowsBetween(Window.unboundedPreceding, 0))
    sums = instants.withColumn("so_far", so_far.cast("decimal(38,6)"))
    passed = F.col("received_at").isNotNull() & (F.col("so_far").cast("double") > F.col("daily_budget"))
    fired = F.struct(F.col("received_at").alias("crossed_at"), F.col("so_far").alias("spent_at_crossing"), "daily_budget", F.lit(batch_id).cast("long").alias("batch_id"))
    return sums.groupBy(*key).agg(
        F.max("daily_budget").alias("daily_budget"),
        F.sum("amount").cast("decimal(38,6)").alias("total"),
        F.coalesce(F.max("alert"), F.min(F.when(passed, fired)).cast(ALERT)).alias("alert"),
    )


def spend_alerts(
    rows: DataFrame, campaigns: DataFrame, st: TableStore, checkpoint: str, table: str = "stream_spend_alerts"
) -> StreamingQuery:
    """Alert when a campaign's spend on a report day first exceeds its daily budget.

    Rows are cleaned and joined to the campaign budgets.  ``<table>_totals``
    keeps the cumulative spend per campaign and day, adding rows with equal
    ``received_at`` together; the first instant above the budget is the alert.
    Each alert is appended to ``table`` once, by the micro-batch in which it fires.
    """
    budgets = campaigns.where(F.col("daily_budget").isNotNull()).select("xyz_campaign_id", "daily_budget")
    joined = clean(rows).where(F.col("xyz_campaign_id").isNotNull()).join(budgets, "xyz_campaign_id", "inner")
    spend = joined.select("xyz_campaign_id", "report_date", "daily_budget", "received_at", "spent")
    totals = f"{table}_totals"

    def handler(batch: DataFrame, batch_id: int) -> None:
        known = st.read(totals) if st.exists(totals) else None
        # The batch id travels in the same commit as the totals, so a replay adds nothing.
        if known is None or st.current_note(totals).get("batch_id", -1) < batch_id:
            st.replace(totals, _alerts_with(known, batch, batch_id), note={"batch_id": batch_id})
        if not _batch_done(st, table, batch_id):
            fired = st.read(totals).where(F.col("alert.batch_id") == batch_id)
            st.append(table, fired.select(
                "xyz_campaign_id", "report_date", "alert.daily_budget", "alert.crossed_at",
                F.col("alert.spent_at_crossing").cast("double").alias("spent_at_crossing"),
            ), {"batch_id": batch_id})

    return _start(spend, table, checkpoint, handler, mode="append")


def spend_alert_rows(st: TableStore, table: str = "stream_spend_alerts") -> DataFrame:
    """Alerts fired so far, with the campaign-day's current total as ``final_spent``."""
    totals = st.read(f"{table}_totals").select("xyz_campaign_id", "report_date", F.col("total").cast("double").alias("final_spent"))
    return st.read(table).join(totals, ["xyz_campaign_id", "report_date"])


def read_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 30) -> DataFrame:
    """Delivered ad-log rows landing as Parquet files in ``landing_dir``, oldest files first."""
    from adpulse.schema import DELIVERED_SCHEMA

    return (
        spark.readStream.schema(DELIVERED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

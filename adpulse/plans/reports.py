"""Reports over the current ad lines (the merged staging table) and the daily metrics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.rates import exact_sum, ratio_if_positive, ratio_or_null
from adpulse.functions.text import gender_label, strip_ws
from adpulse.operators import stats
from adpulse.operators.cleaning import clean_ad_logs as clean
from adpulse.operators.ordering import ranked_running_total
from adpulse.operators.rollups import daily_campaign_metrics as daily_metrics
from adpulse.plans.common import store, tables
from adpulse.session import checkpointed
from adpulse.plans.delivery import current_lines
from adpulse.plans.sql_fragments import CLEANED, CURRENT_LINES, money_sum, strip
from adpulse.schema import DELIVERED_COLUMNS

TREND_EPOCH = _dt.date(2026, 1, 1)


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_metrics(current_lines(spark, source_dir))


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("xyz_campaign_id").isNotNull())


def campaign_rolling_7day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and report day: trailing seven-calendar-day totals and click-through rate.

    The window runs over the daily rows of one campaign (at most one row per
    day), ordered by day number, covering day - 6 .. day.
    """
    daily = _daily(spark, source_dir).withColumn("_day", F.unix_date("report_date"))
    w = Window.partitionBy("xyz_campaign_id").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "xyz_campaign_id",
        "report_date",
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
        F.sum("clicks").over(w).alias("clicks_7d"),
        F.sum("impressions").over(w).alias("impressions_7d"),
        F.sum(F.col("spent").cast("decimal(28,6)")).over(w).cast("double").alias("spent_7d"),
    ).withColumn("ctr_7d", ratio_or_null("clicks_7d", "impressions_7d"))


def campaign_day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and report day: spend against the campaign's previous day with data."""
    daily = _daily(spark, source_dir)
    w = Window.partitionBy("xyz_campaign_id").orderBy("report_date")
    out = daily.select(
        "xyz_campaign_id",
        "report_date",
        "spent",
        F.lag("report_date").over(w).alias("prev_report_date"),
        F.lag("spent").over(w).alias("prev_spent"),
    )
    return out.withColumns(
        {
            "spent_change": F.col("spent") - F.col("prev_spent"),
            "pct_change": ratio_or_null(F.col("spent") - F.col("prev_spent"), "prev_spent"),
        }
    )


def segment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals for all eight groupings of age, gender and interest, subtotals and grand total included.

    Lines are summed per segment first, so the cube multiplies segments, not lines.
    """
    segments = current_lines(spark, source_dir).groupBy("age", "gender", "interest").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum(F.col("spent").cast("decimal(28,6)")).alias("spent"), F.sum("approved_conversion").alias("approved_conversion"),
    )
    agg = segments.cube("age", "gender", "interest").agg(
        F.grouping("age").cast("boolean").alias("age_all"),
        F.grouping("gender").cast("boolean").alias("gender_all"),
        F.grouping("interest").cast("boolean").alias("interest_all"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        exact_sum("spent").alias("spent"),
        F.sum("approved_conversion").alias("approved_conversion"),
    )
    return agg.withColumn("ctr", ratio_or_null("clicks", "impressions"))


def interest_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery by interest, rolled up to category and a grand total, with taxonomy names.

    Lines are summed per interest first, so the join and the rollup see one row per interest code.
    """
    t = tables(spark, source_dir)
    interests = current_lines(spark, source_dir).groupBy(F.col("interest").try_cast("long").alias("_code")).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum(F.col("spent").cast("decimal(28,6)")).alias("spent")
    )
    taxonomy = t.interest_taxonomy.select(F.col("interest").alias("_code"), "interest_name", "category")
    named = interests.join(taxonomy, "_code", "left").select(
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce("interest_name", F.lit("unknown")).alias("interest_name"),
        "impressions",
        "clicks",
        "spent",
    )
    agg = named.rollup("category", "interest_name").agg(
        F.grouping_id().alias("_g"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        exact_sum("spent").alias("spent"),
    )
    level = F.when(F.col("_g") == 0, "interest").when(F.col("_g") == 1, "category").otherwise("total")
    return agg.select(
        level.alias("level"), "category", "interest_name", "impressions", "clicks", "spent",
        ratio_or_null("clicks", "impressions").alias("ctr"),
    )


def budget_pacing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and report day: spend against the daily budget and the flight."""
    t = tables(spark, source_dir)
    daily = _known(_daily(spark, source_dir))
    camp = t.campaigns.select("xyz_campaign_id", "daily_budget", "start_date", "end_date", F.lit(True).alias("_known"))
    j = daily.join(camp, "xyz_campaign_id", "left")
    pacing = F.when(F.col("_known") & (F.col("daily_budget") != 0), F.col("spent") / F.col("daily_budget"))
    status = (
        F.when(F.col("_known").isNull(), "unknown_campaign")
        .when(F.col("pacing").isNull(), "no_budget")
        .when(F.col("pacing") > 1, "over")
        .when(F.col("pacing") < 0.5, "under")
        .otherwise("on_track")
    )
    in_flight = F.when(
        F.col("_known"),
        (F.col("start_date") <= F.col("report_date"))
        & (F.col("end_date").isNull() | (F.col("report_date") <= F.col("end_date"))),
    )
    return (
        j.withColumn("pacing", pacing)
        .withColumn("status", status)
        .select("xyz_campaign_id", "report_date", "spent", "daily_budget", "pacing", "status",
                F.coalesce(in_flight, F.when(F.col("_known"), F.lit(False))).alias("in_flight"))
    )


def _campaign_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _known(current_lines(spark, source_dir)).groupBy("xyz_campaign_id").agg(exact_sum("spent").alias("spent"))


def top_campaigns_by_spend(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` campaigns with the highest total spend, with their names.

    ``orderBy().limit()`` is a distributed top-k: each task keeps its best
    ``n`` and only those are merged.
    """
    t = tables(spark, source_dir)
    top = _campaign_spend(spark, source_dir).orderBy(F.col("spent").desc(), F.col("xyz_campaign_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("spent").desc(), F.col("xyz_campaign_id").asc())).cast("int"))
    names = t.campaigns.select("xyz_campaign_id", strip_ws("campaign_name").alias("campaign_name"))
    return ranked.join(names, "xyz_campaign_id", "left").select("rank", "xyz_campaign_id", "campaign_name", "spent")


def top_segments_per_campaign(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Per campaign, the ``n`` audience segments with the most clicks (then spend, then keys).

    Segments are aggregated first, so the window ranks one row per segment,
    bounded by the segment domain rather than by the rows delivered.
    """
    seg = _known(current_lines(spark, source_dir)).groupBy("xyz_campaign_id", "age", "gender", "interest").agg(
        F.sum("clicks").alias("clicks"), exact_sum("spent").alias("spent")
    )
    w = Window.partitionBy("xyz_campaign_id").orderBy(
        F.col("clicks").desc(), F.col("spent").desc(),
        F.col("age").asc_nulls_last(), F.col("gender").asc_nulls_last(), F.col("interest").asc_nulls_last(),
    )
    return seg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "xyz_campaign_id", "rank", "age", "gender", "interest", "clicks", "spent"
    )


def campaign_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: impressions -> clicks -> enquiries -> approved sales, with step rates and costs."""
    agg = current_lines(spark, source_dir).groupBy("xyz_campaign_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("total_conversion").alias("enquiries"),
        F.sum("approved_conversion").alias("approved"),
        exact_sum("spent").alias("spent"),
    )
    return agg.withColumns(
        {
            "click_rate": ratio_or_null("clicks", "impressions"),
            "enquiry_rate": ratio_or_null("enquiries", "clicks"),
            "approval_rate": ratio_or_null("approved", "enquiries"),
            "cost_per_click": ratio_or_null("spent", "clicks"),
            "cost_per_approved": ratio_or_null("spent", "approved"),
        }
    )


def campaign_ctr_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign, the least-squares slope of daily click-through rate over report days."""
    daily = _known(_daily(spark, source_dir)).where(F.col("impressions") > 0)
    x = F.datediff(F.col("report_date"), F.lit(TREND_EPOCH)).cast("double")
    pts = daily.select("xyz_campaign_id", x.alias("x"), F.col("ctr").alias("y"))
    agg = pts.groupBy("xyz_campaign_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("y").alias("mean_ctr"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
    )
    slope = F.when((F.col("days") >= 2) & (F.col("_vx") > 0), F.col("_cxy") / F.col("_vx"))
    return agg.select("xyz_campaign_id", "days", "mean_ctr", slope.alias("slope_per_day"))


def approx_distinct_ads(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per campaign: delivered rows and a HyperLogLog++ estimate of distinct ads (1 % error)."""
    return tables(spark, source_dir).ad_logs.groupBy("xyz_campaign_id").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.approx_count_distinct("ad_id", rsd).alias("approx_ads")
    )


def _cpc_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _known(current_lines(spark, source_dir)).where(F.col("clicks") > 0)
    return lines.select("xyz_campaign_id", (F.col("spent") / F.col("clicks")).alias("cpc"))


def approx_cpc_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per campaign: approximate median and 90th percentile of cost per click (rank error 1/accuracy)."""
    q = F.percentile_approx("cpc", [0.5, 0.9], accuracy)
    return _cpc_lines(spark, source_dir).groupBy("xyz_campaign_id").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q")
    ).select("xyz_campaign_id", "lines", F.col("q")[0].alias("cpc_p50"), F.col("q")[1].alias("cpc_p90"))


def exact_cpc_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: the exact median cost per click (mean of the two middle values when even)."""
    med = stats.exact_median(_cpc_lines(spark, source_dir), "xyz_campaign_id", "cpc")
    return med.select("xyz_campaign_id", "lines", F.col("median").alias("cpc_median"))


def heavy_hitter_interests(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Interests receiving at least ``share`` of all impressions, with their impressions.

    Exact: impressions are summed per interest (combined map-side, one row
    per interest per task) and the total comes from those sums.
    """
    per = clean(tables(spark, source_dir).ad_logs).groupBy("interest").agg(F.sum("impressions").alias("est_impressions"))
    per = per.transform(checkpointed)
    total = per.agg(F.sum("est_impressions")).collect()[0][0] or 0
    return per.where(F.col("est_impressions") >= F.lit(share * total)).select("interest", "est_impressions")


def stratified_ad_sample(spark: SparkSession, source_dir: str, seed: int = 7, fraction: float = 0.1) -> DataFrame:
    """A reproducible ``fraction`` sample of current ad lines, drawn independently per line.

    Each line is kept when a hash of (seed, ad_id, report_date) falls below
    the fraction, so every campaign stratum keeps about that fraction, the
    same seed always gives the same rows, and no shuffle is needed.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "ad_id", "report_date"), F.lit(1_000_000))
    return current_lines(spark, source_dir).where(bucket < int(round(fraction * 1_000_000)))


def smoothed_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's click-through rate shrunk toward its campaign's with a moment-fitted beta prior."""
    lines = _known(current_lines(spark, source_dir)).where(F.col("impressions") > 0)
    lines = lines.withColumn("raw_ctr", F.col("clicks") / F.col("impressions"))
    j = stats.with_group_stats(lines, "xyz_campaign_id", {"_m": F.avg("raw_ctr"), "_v": F.var_pop("raw_ctr")})
    k = F.col("_m") * (1 - F.col("_m")) / F.col("_v") - 1
    ok = (F.col("_v") > 0) & (k > 0)
    alpha = F.when(ok, F.col("_m") * k).otherwise(0.0)
    beta = F.when(ok, (1 - F.col("_m")) * k).otherwise(0.0)
    out = j.select("ad_id", "report_date", "xyz_campaign_id", "raw_ctr", "clicks", "impressions", alpha.alias("alpha"), beta.alias("beta"))
    return out.select(
        "ad_id", "report_date", "xyz_campaign_id", "raw_ctr", "alpha", "beta",
        ((F.col("clicks") + F.col("alpha")) / (F.col("impressions") + F.col("alpha") + F.col("beta"))).alias("smoothed_ctr"),
    )


def gender_ctr_ztest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: two-proportion z-test of female against male click-through."""
    lines = _known(current_lines(spark, source_dir)).where(
        F.col("gender").isin("m", "f") & (F.col("clicks") <= F.col("impressions"))
    )

    def total(col: str, g: str):
        return F.sum(F.when(F.col("gender") == g, F.col(col)).otherwise(F.lit(0)))

    agg = lines.groupBy("xyz_campaign_id").agg(
        total("impressions", "f").alias("impressions_f"), total("clicks", "f").alias("clicks_f"),
        total("impressions", "m").alias("impressions_m"), total("clicks", "m").alias("clicks_m"),
    )
    nf, nm, cf, cm = (F.col(c).cast("double") for c in ("impressions_f", "impressions_m", "clicks_f", "clicks_m"))
    p = F.try_divide(cf + cm, nf + nm)
    valid = (nf > 0) & (nm > 0) & (p > 0) & (p < 1)
    z = F.when(valid, F.try_divide(F.try_divide(cf, nf) - F.try_divide(cm, nm), F.sqrt(p * (1 - p) * F.try_divide(nf + nm, nf * nm))))
    out = agg.withColumn("z", z)
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), stats.normal_two_sided_p(F.col("z"))))


def conversion_rate_intervals(spark: SparkSession, source_dir: str, z: float = 1.959963984540054) -> DataFrame:
    """Per age band and gender: approval rate of enquiries with a 95 % Wilson interval."""
    lines = current_lines(spark, source_dir).where(F.col("approved_conversion") <= F.col("total_conversion"))
    agg = lines.groupBy("age", "gender").agg(
        F.sum("total_conversion").alias("n"), F.sum("approved_conversion").alias("k")
    )
    n = F.col("n").cast("double")
    rate = F.when(n > 0, F.col("k") / n)
    z2 = z * z
    centre = (F.col("rate") + z2 / (2 * n)) / (1 + z2 / n)
    half = z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    out = agg.withColumn("rate", rate)
    return out.select("age", "gender", "n", "k", "rate",
                      F.when(n > 0, centre - half).alias("low"), F.when(n > 0, centre + half).alias("high"))


def ctr_outlier_ads(spark: SparkSession, source_dir: str, threshold: float = 3.0) -> DataFrame:
    """Ad lines whose click-through rate is more than ``threshold`` standard deviations from the campaign mean."""
    lines = _known(current_lines(spark, source_dir)).where(F.col("impressions") > 0)
    lines = lines.withColumn("reach", F.col("clicks") / F.col("impressions"))
    j = stats.with_group_stats(lines, "xyz_campaign_id", {"campaign_mean": F.avg("reach"), "campaign_sd": F.stddev_pop("reach")})
    j = j.where(F.col("campaign_sd") > 0).withColumn("z", (F.col("reach") - F.col("campaign_mean")) / F.col("campaign_sd"))
    return j.where(F.abs("z") > threshold).select("ad_id", "report_date", "xyz_campaign_id", "reach", "campaign_mean", "campaign_sd", "z")


def spend_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns ranked by spend with their share and cumulative share of all spend (Pareto curve).

    The ranking and the running total are computed with a distributed sort,
    not a single-task window.
    """
    spend = _campaign_spend(spark, source_dir).transform(checkpointed)
    ranked = ranked_running_total(spend, [F.col("spent").desc(), F.col("xyz_campaign_id").asc()], "spent", "rank", "_cum")
    total = spend.agg(F.sum(F.col("spent").cast("decimal(38,6)"))).collect()[0][0]
    total = float(total) if total is not None else 0.0
    share = (lambda c: F.col(c) / F.lit(total)) if total != 0 else (lambda c: F.lit(None).cast("double"))
    return ranked.select("xyz_campaign_id", "spent", "rank", share("spent").alias("share"), share("_cum").alias("cumulative_share"))


def measure_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ad lines whose measures are implausible together, one row per (row, anomaly)."""
    from adpulse.operators.quality import tag_failures

    rows = clean(tables(spark, source_dir).ad_logs)
    c = F.col
    tags = {
        "clicks_over_impressions": c("clicks") > c("impressions"),
        "spend_without_clicks": (c("spent") > 0) & (c("clicks") == 0),
        "clicks_without_spend": (c("clicks") > 0) & (c("spent") == 0),
        "approved_over_enquiries": c("approved_conversion") > c("total_conversion"),
        "conversions_without_clicks": (c("total_conversion") > 0) & (c("clicks") == 0),
    }
    tagged = tag_failures(rows, tags, "anomaly")
    return tagged.select("anomaly", "ad_id", "xyz_campaign_id", "export_id", "report_date",
                         "impressions", "clicks", "spent", "total_conversion", "approved_conversion")


def campaign_flight_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: rows and spend delivered on report days outside the campaign's flight."""
    t = tables(spark, source_dir)
    camp = t.campaigns.select("xyz_campaign_id", "start_date", "end_date")
    j = current_lines(spark, source_dir).join(camp, "xyz_campaign_id", "inner")
    before = F.col("report_date") < F.col("start_date")
    inverted = F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date"))
    after = ~before & ((F.col("end_date").isNotNull() & (F.col("report_date") > F.col("end_date"))) | inverted)
    agg = j.groupBy("xyz_campaign_id").agg(
        F.count_if(before).alias("rows_before"),
        F.count_if(after).alias("rows_after"),
        F.sum(F.when(before | after, F.col("spent").cast("decimal(28,6)"))).cast("double").alias("spent_outside"),
    )
    return agg.where((F.col("rows_before") + F.col("rows_after")) > 0)


def audience_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age band and gender groups ranked by cost per approved sale (cheapest first)."""
    agg = current_lines(spark, source_dir).groupBy("age", "gender").agg(
        exact_sum("spent").alias("spent"), F.sum("clicks").alias("clicks"), F.sum("approved_conversion").alias("approved")
    ).withColumn("cost_per_approved", ratio_or_null("spent", "approved"))
    w = Window.partitionBy(F.col("cost_per_approved").isNull()).orderBy(
        F.col("cost_per_approved").asc(), F.col("age").asc_nulls_last(), F.col("gender").asc_nulls_last()
    )
    return agg.withColumn(
        "rank", F.when(F.col("cost_per_approved").isNotNull(), F.row_number().over(w)).cast("int")
    ).select("age", "gender", "spent", "clicks", "approved", "cost_per_approved", "rank")


def interest_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and interest: the campaign's click share of the interest against the overall share (lift)."""
    lines = _known(current_lines(spark, source_dir))
    ci = lines.groupBy("xyz_campaign_id", "interest").agg(F.sum("clicks").alias("clicks")).transform(checkpointed)
    per_campaign = ci.groupBy("xyz_campaign_id").agg(F.sum("clicks").alias("_cc"))
    per_interest = ci.groupBy("interest").agg(F.sum("clicks").alias("_ic"))
    overall = ci.agg(F.sum("clicks")).collect()[0][0] or 0
    j = ci.join(per_campaign, "xyz_campaign_id").join(per_interest, "interest")
    out = j.select(
        "xyz_campaign_id", "interest", "clicks",
        ratio_or_null("clicks", "_cc").alias("campaign_share"),
        ratio_or_null("_ic", F.lit(overall)).alias("overall_share"),
    )
    return out.withColumn("lift", ratio_or_null("campaign_share", "overall_share"))


def campaign_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per known campaign: active days, spend, average daily spend and budget use."""
    t = tables(spark, source_dir)
    daily = _known(_daily(spark, source_dir)).groupBy("xyz_campaign_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("report_date").alias("first_day"),
        F.max("report_date").alias("last_day"),
        F.sum(F.col("spent").cast("decimal(28,6)")).cast("double").alias("spent"),
    )
    j = t.campaigns.join(daily, "xyz_campaign_id", "left")
    days = F.coalesce("active_days", F.lit(0).cast("long"))
    spent = F.coalesce("spent", F.lit(0.0))
    budget_ok = F.col("daily_budget").isNotNull() & (F.col("daily_budget") != 0) & (days > 0)
    return j.select(
        "xyz_campaign_id",
        strip_ws("campaign_name").alias("campaign_name"),
        days.alias("active_days"),
        "first_day",
        "last_day",
        spent.alias("spent"),
        F.when(days > 0, spent / days).alias("avg_daily_spent"),
        F.when(budget_ok, spent / (F.col("daily_budget") * days)).alias("budget_use"),
    )


def segment_metrics_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment metrics per report day over current ad lines, written partitioned by day."""
    lines = current_lines(spark, source_dir).withColumnRenamed("xyz_campaign_id", "campaign_id").withColumn(
        "gender", gender_label("gender")
    )
    keys = ["report_date", "campaign_id", "fb_campaign_id", "age", "gender", "interest"]
    agg = lines.groupBy(*keys).agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        exact_sum("spent").alias("total_spent"),
        F.sum("total_conversion").alias("total_conversion"),
        F.sum("approved_conversion").alias("approved_conversion"),
    )
    rate = ratio_if_positive("total_clicks", "total_impressions")
    out = agg.withColumns({"click_rate": rate, "spent_rate": ratio_if_positive("total_spent", "total_clicks"), "reach": rate})
    st = store(spark)
    version = st.replace("segment_metrics_daily", out, partition_by="report_date")
    cols = out.columns
    return st.read_version(version).select(*cols)


def rollup_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both rollups against the staging totals, measure by measure."""
    from adpulse.operators import rollups

    staging = clean(tables(spark, source_dir).ad_logs).transform(checkpointed)
    camp = rollups.campaign_metrics(rollups.staged_logs(staging))
    seg = rollups.segment_metrics(rollups.enriched_logs(staging))
    measures = ["impressions", "clicks", "spent", "total_conversion", "approved_conversion"]
    camp_cols = ["total_impressions", "total_clicks", "total_spent", "total_conversion", "total_approved_conversion"]
    seg_cols = ["total_impressions", "total_clicks", "total_spent", "total_conversion", "approved_conversion"]

    def totals(df, cols):
        row = df.agg(*[F.sum(F.col(c).cast("decimal(38,6)")).alias(c) for c in cols]).collect()[0]
        return [float(row[c]) if row[c] is not None else 0.0 for c in cols]

    st, ct, sg = totals(staging, measures), totals(camp, camp_cols), totals(seg, seg_cols)
    rows = []
    for m, a, b, c in zip(measures, st, ct, sg):
        if m == "spent":
            ok = all(abs(x - a) <= 1e-9 * max(1.0, abs(a)) for x in (b, c))
        else:
            ok = a == b == c
        rows.append((m, a, b, c, ok))
    return spark.createDataFrame(rows, "measure string, staging_total double, campaign_total double, segment_total double, matches boolean")



# Reference SQL (DuckDB) of the jobs above, over the source tables.
_DAILY = f"""
SELECT xyz_campaign_id, report_date, count(DISTINCT ad_id) AS ads, SUM(impressions) AS impressions,
  SUM(clicks) AS clicks, {money_sum('spent')} AS spent
FROM ({CURRENT_LINES}) GROUP BY xyz_campaign_id, report_date
"""

CAMPAIGN_ROLLING_7DAY_SQL = f"""
SELECT a.xyz_campaign_id, a.report_date, CAST(count(*) AS INTEGER) AS days_7d,
  CAST(SUM(b.clicks) AS BIGINT) AS clicks_7d, CAST(SUM(b.impressions) AS BIGINT) AS impressions_7d,
  CAST(SUM(CAST(b.spent AS DECIMAL(28,6))) AS DOUBLE) AS spent_7d,
  CAST(SUM(b.clicks) AS DOUBLE) / NULLIF(SUM(b.impressions), 0) AS ctr_7d
FROM ({_DAILY}) a JOIN ({_DAILY}) b
  ON a.xyz_campaign_id IS NOT DISTINCT FROM b.xyz_campaign_id
 AND b.report_date BETWEEN a.report_date - INTERVAL 6 DAY AND a.report_date
GROUP BY a.xyz_campaign_id, a.report_date
"""

CAMPAIGN_DAY_OVER_DAY_SQL = f"""
SELECT xyz_campaign_id, report_date, spent, prev_report_date, prev_spent, spent - prev_spent AS spent_change,
  (spent - prev_spent) / NULLIF(prev_spent, 0) AS pct_change
FROM (SELECT *, lag(report_date) OVER w AS prev_report_date, lag(spent) OVER w AS prev_spent
      FROM ({_DAILY}) WINDOW w AS (PARTITION BY xyz_campaign_id ORDER BY report_date))
"""

SEGMENT_CUBE_SQL = f"""
SELECT age, gender, interest, grouping(age) = 1 AS age_all, grouping(gender) = 1 AS gender_all,
  grouping(interest) = 1 AS interest_all, CAST(SUM(impressions) AS BIGINT) AS impressions,
  CAST(SUM(clicks) AS BIGINT) AS clicks, {money_sum('spent')} AS spent,
  CAST(SUM(approved_conversion) AS BIGINT) AS approved_conversion,
  CAST(SUM(clicks) AS DOUBLE) / NULLIF(SUM(impressions), 0) AS ctr
FROM ({CURRENT_LINES}) GROUP BY CUBE (age, gender, interest)
"""

INTEREST_CATEGORY_ROLLUP_SQL = f"""
SELECT CASE grouping(category, interest_name) WHEN 0 THEN 'interest' WHEN 1 THEN 'category' ELSE 'total' END AS level,
  category, interest_name, CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
  {money_sum('spent')} AS spent, CAST(SUM(clicks) AS DOUBLE) / NULLIF(SUM(impressions), 0) AS ctr
FROM (SELECT coalesce(t.category, 'unknown') AS category, coalesce(t.interest_name, 'unknown') AS interest_name,
        l.impressions, l.clicks, l.spent
      FROM ({CURRENT_LINES}) l LEFT JOIN interest_taxonomy t ON TRY_CAST(l.interest AS BIGINT) = t.interest)
GROUP BY ROLLUP (category, interest_name)
"""

BUDGET_PACING_SQL = f"""
SELECT d.xyz_campaign_id, d.report_date, d.spent, c.daily_budget,
  CASE WHEN c.xyz_campaign_id IS NOT NULL AND c.daily_budget <> 0 THEN d.spent / c.daily_budget END AS pacing,
  CASE WHEN c.xyz_campaign_id IS NULL THEN 'unknown_campaign'
       WHEN c.daily_budget IS NULL OR c.daily_budget = 0 THEN 'no_budget'
       WHEN d.spent / c.daily_budget > 1 THEN 'over'
       WHEN d.spent / c.daily_budget < 0.5 THEN 'under' ELSE 'on_track' END AS status,
  CASE WHEN c.xyz_campaign_id IS NOT NULL THEN
    c.start_date <= d.report_date AND (c.end_date IS NULL OR d.report_date <= c.end_date) END AS in_flight
FROM ({_DAILY}) d LEFT JOIN campaigns c USING (xyz_campaign_id)
WHERE d.xyz_campaign_id IS NOT NULL
"""

_SPEND = f"""
SELECT xyz_campaign_id, {money_sum('spent')} AS spent FROM ({CURRENT_LINES})
WHERE xyz_campaign_id IS NOT NULL GROUP BY xyz_campaign_id
"""

TOP_CAMPAIGNS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY s.spent DESC, s.xyz_campaign_id) AS INTEGER) AS rank, s.xyz_campaign_id,
  {strip('c.campaign_name')} AS campaign_name, s.spent
FROM ({_SPEND}) s LEFT JOIN campaigns c USING (xyz_campaign_id)
ORDER BY s.spent DESC, s.xyz_campaign_id LIMIT 10
"""

TOP_SEGMENTS_PER_CAMPAIGN_SQL = f"""
SELECT xyz_campaign_id, rank, age, gender, interest, clicks, spent FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY xyz_campaign_id ORDER BY clicks DESC, spent DESC,
      age ASC NULLS LAST, gender ASC NULLS LAST, interest ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT xyz_campaign_id, age, gender, interest, CAST(SUM(clicks) AS BIGINT) AS clicks, {money_sum('spent')} AS spent
        FROM ({CURRENT_LINES}) WHERE xyz_campaign_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

CAMPAIGN_FUNNEL_SQL = f"""
SELECT *, CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS click_rate,
  CAST(enquiries AS DOUBLE) / NULLIF(clicks, 0) AS enquiry_rate,
  CAST(approved AS DOUBLE) / NULLIF(enquiries, 0) AS approval_rate,
  spent / NULLIF(clicks, 0) AS cost_per_click, spent / NULLIF(approved, 0) AS cost_per_approved
FROM (SELECT xyz_campaign_id, CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
        CAST(SUM(total_conversion) AS BIGINT) AS enquiries, CAST(SUM(approved_conversion) AS BIGINT) AS approved,
        {money_sum('spent')} AS spent
      FROM ({CURRENT_LINES}) GROUP BY xyz_campaign_id)
"""

CAMPAIGN_CTR_TREND_SQL = f"""
SELECT xyz_campaign_id, count(*) AS days, avg(y) AS mean_ctr,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope_per_day
FROM (SELECT xyz_campaign_id, CAST(date_diff('day', DATE '2026-01-01', report_date) AS DOUBLE) AS x,
        CAST(clicks AS DOUBLE) / impressions AS y
      FROM ({_DAILY}) WHERE xyz_campaign_id IS NOT NULL AND impressions > 0)
GROUP BY xyz_campaign_id
"""

_CPC = f"""
SELECT xyz_campaign_id, spent / clicks AS cpc FROM ({CURRENT_LINES})
WHERE xyz_campaign_id IS NOT NULL AND clicks > 0
"""

EXACT_CPC_MEDIAN_SQL = f"""
SELECT xyz_campaign_id, count(*) AS lines, CAST(median(cpc) AS DOUBLE) AS cpc_median FROM ({_CPC}) GROUP BY xyz_campaign_id
"""

HEAVY_HITTER_INTERESTS_SQL = f"""
SELECT interest, est_impressions FROM (
  SELECT interest, CAST(SUM(impressions) AS BIGINT) AS est_impressions, SUM(SUM(impressions)) OVER () AS t
  FROM ({CLEANED}) GROUP BY interest)
WHERE est_impressions >= 0.01 * t
"""

SMOOTHED_CTR_SQL = f"""
WITH l AS (SELECT ad_id, report_date, xyz_campaign_id, clicks, impressions, CAST(clicks AS DOUBLE) / impressions AS raw_ctr
           FROM ({CURRENT_LINES}) WHERE xyz_campaign_id IS NOT NULL AND impressions > 0),
s AS (SELECT xyz_campaign_id, avg(raw_ctr) AS m, var_pop(raw_ctr) AS v FROM l GROUP BY xyz_campaign_id),
p AS (SELECT xyz_campaign_id,
        CASE WHEN v > 0 AND m * (1 - m) / v - 1 > 0 THEN m * (m * (1 - m) / v - 1) ELSE 0.0 END AS alpha,
        CASE WHEN v > 0 AND m * (1 - m) / v - 1 > 0 THEN (1 - m) * (m * (1 - m) / v - 1) ELSE 0.0 END AS beta
      FROM s)
SELECT ad_id, report_date, xyz_campaign_id, raw_ctr, alpha, beta,
  (clicks + alpha) / (impressions + alpha + beta) AS smoothed_ctr
FROM l JOIN p USING (xyz_campaign_id)
"""

CONVERSION_RATE_INTERVALS_SQL = f"""
WITH g AS (SELECT age, gender, CAST(SUM(total_conversion) AS BIGINT) AS n, CAST(SUM(approved_conversion) AS BIGINT) AS k
           FROM ({CURRENT_LINES}) WHERE approved_conversion <= total_conversion GROUP BY age, gender),
r AS (SELECT *, CASE WHEN n > 0 THEN CAST(k AS DOUBLE) / n END AS rate, 1.959963984540054 AS z FROM g)
SELECT age, gender, n, k, rate,
  CASE WHEN n > 0 THEN (rate + z*z/(2*n)) / (1 + z*z/n) - z * sqrt(rate*(1-rate)/n + z*z/(4*n*n)) / (1 + z*z/n) END AS low,
  CASE WHEN n > 0 THEN (rate + z*z/(2*n)) / (1 + z*z/n) + z * sqrt(rate*(1-rate)/n + z*z/(4*n*n)) / (1 + z*z/n) END AS high
FROM r
"""

CTR_OUTLIER_ADS_SQL = f"""
WITH l AS (SELECT ad_id, report_date, xyz_campaign_id, CAST(clicks AS DOUBLE) / impressions AS reach
           FROM ({CURRENT_LINES}) WHERE xyz_campaign_id IS NOT NULL AND impressions > 0),
s AS (SELECT xyz_campaign_id, avg(reach) AS campaign_mean, stddev_pop(reach) AS campaign_sd FROM l GROUP BY xyz_campaign_id)
SELECT ad_id, report_date, xyz_campaign_id, reach, campaign_mean, campaign_sd, (reach - campaign_mean) / campaign_sd AS z
FROM l JOIN s USING (xyz_campaign_id)
WHERE campaign_sd > 0 AND abs((reach - campaign_mean) / campaign_sd) > 3
"""

SPEND_CONCENTRATION_SQL = f"""
SELECT xyz_campaign_id, spent, row_number() OVER (ORDER BY spent DESC, xyz_campaign_id) AS rank,
  spent / NULLIF(SUM(spent) OVER (), 0) AS share,
  CAST(SUM(CAST(spent AS DECIMAL(38,6))) OVER (ORDER BY spent DESC, xyz_campaign_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
    / NULLIF(SUM(spent) OVER (), 0) AS cumulative_share
FROM ({_SPEND})
"""

MEASURE_ANOMALIES_SQL = f"""
SELECT a.anomaly, ad_id, xyz_campaign_id, export_id, report_date, impressions, clicks, spent, total_conversion, approved_conversion
FROM ({CLEANED}) c, (VALUES ('clicks_over_impressions'), ('spend_without_clicks'), ('clicks_without_spend'),
                            ('approved_over_enquiries'), ('conversions_without_clicks')) a(anomaly)
WHERE (a.anomaly = 'clicks_over_impressions' AND clicks > impressions)
   OR (a.anomaly = 'spend_without_clicks' AND spent > 0 AND clicks = 0)
   OR (a.anomaly = 'clicks_without_spend' AND clicks > 0 AND spent = 0)
   OR (a.anomaly = 'approved_over_enquiries' AND approved_conversion > total_conversion)
   OR (a.anomaly = 'conversions_without_clicks' AND total_conversion > 0 AND clicks = 0)
"""

CAMPAIGN_FLIGHT_VIOLATIONS_SQL = f"""
SELECT xyz_campaign_id, count(*) FILTER (WHERE b) AS rows_before, count(*) FILTER (WHERE NOT b AND a) AS rows_after,
  CAST(SUM(CAST(spent AS DECIMAL(28,6))) FILTER (WHERE b OR a) AS DOUBLE) AS spent_outside
FROM (SELECT l.xyz_campaign_id, l.spent, l.report_date < c.start_date AS b,
        (c.end_date IS NOT NULL AND l.report_date > c.end_date) OR (c.end_date IS NOT NULL AND c.end_date < c.start_date) AS a
      FROM ({CURRENT_LINES}) l JOIN campaigns c USING (xyz_campaign_id))
GROUP BY xyz_campaign_id HAVING count(*) FILTER (WHERE b OR a) > 0
"""

AUDIENCE_EFFICIENCY_SQL = f"""
SELECT age, gender, spent, clicks, approved, cost_per_approved,
  CASE WHEN cost_per_approved IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY cost_per_approved IS NULL
       ORDER BY cost_per_approved, age NULLS LAST, gender NULLS LAST) AS INTEGER) END AS rank
FROM (SELECT age, gender, {money_sum('spent')} AS spent, CAST(SUM(clicks) AS BIGINT) AS clicks,
        CAST(SUM(approved_conversion) AS BIGINT) AS approved,
        {money_sum('spent')} / NULLIF(SUM(approved_conversion), 0) AS cost_per_approved
      FROM ({CURRENT_LINES}) GROUP BY age, gender)
"""

INTEREST_AFFINITY_SQL = f"""
WITH ci AS (SELECT xyz_campaign_id, interest, CAST(SUM(clicks) AS BIGINT) AS clicks FROM ({CURRENT_LINES})
            WHERE xyz_campaign_id IS NOT NULL GROUP BY ALL),
x AS (SELECT *, CAST(clicks AS DOUBLE) / NULLIF(SUM(clicks) OVER (PARTITION BY xyz_campaign_id), 0) AS campaign_share,
        CAST(SUM(clicks) OVER (PARTITION BY interest) AS DOUBLE) / NULLIF(SUM(clicks) OVER (), 0) AS overall_share FROM ci)
SELECT *, campaign_share / NULLIF(overall_share, 0) AS lift FROM x
"""

CAMPAIGN_LIFETIME_SUMMARY_SQL = f"""
SELECT c.xyz_campaign_id, {strip('c.campaign_name')} AS campaign_name,
  coalesce(d.active_days, 0) AS active_days, d.first_day, d.last_day, coalesce(d.spent, 0.0) AS spent,
  CASE WHEN coalesce(d.active_days, 0) > 0 THEN d.spent / d.active_days END AS avg_daily_spent,
  CASE WHEN c.daily_budget IS NOT NULL AND c.daily_budget <> 0 AND coalesce(d.active_days, 0) > 0
       THEN d.spent / (c.daily_budget * d.active_days) END AS budget_use
FROM campaigns c LEFT JOIN (
  SELECT xyz_campaign_id, count(*) AS active_days, min(report_date) AS first_day, max(report_date) AS last_day,
    CAST(SUM(CAST(spent AS DECIMAL(28,6))) AS DOUBLE) AS spent
  FROM ({_DAILY}) WHERE xyz_campaign_id IS NOT NULL GROUP BY xyz_campaign_id) d USING (xyz_campaign_id)
"""

SEGMENT_METRICS_DAILY_SQL = f"""
SELECT *, CASE WHEN total_impressions > 0 THEN CAST(total_clicks AS DOUBLE) / total_impressions ELSE 0.0 END AS click_rate,
  CASE WHEN total_clicks > 0 THEN total_spent / total_clicks ELSE 0.0 END AS spent_rate,
  CASE WHEN total_impressions > 0 THEN CAST(total_clicks AS DOUBLE) / total_impressions ELSE 0.0 END AS reach
FROM (SELECT report_date, xyz_campaign_id AS campaign_id, fb_campaign_id, age,
        CASE WHEN gender = 'm' THEN 'Male' WHEN gender = 'f' THEN 'Female' ELSE 'Other' END AS gender, interest,
        CAST(SUM(impressions) AS BIGINT) AS total_impressions, CAST(SUM(clicks) AS BIGINT) AS total_clicks,
        {money_sum('spent')} AS total_spent, CAST(SUM(total_conversion) AS BIGINT) AS total_conversion,
        CAST(SUM(approved_conversion) AS BIGINT) AS approved_conversion
      FROM ({CURRENT_LINES}) GROUP BY ALL)
"""


def campaign_name_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign names shared by different campaign ids once case, padding and Unicode form are ignored.

    Accents still count: NFKC folds compatibility forms (full-width letters)
    but keeps accented letters distinct.
    """
    from adpulse.functions.unicode import folded_name

    camp = tables(spark, source_dir).campaigns.select(
        "xyz_campaign_id", "advertiser", folded_name("campaign_name").alias("normalized_name")
    )
    agg = camp.groupBy("normalized_name").agg(
        F.array_sort(F.collect_set("xyz_campaign_id")).alias("xyz_campaign_ids"),
        F.array_sort(F.collect_set("advertiser")).alias("advertisers"),
    )
    return agg.where(F.size("xyz_campaign_ids") >= 2)

"""Learned and fitted jobs: conversion scoring, segment clustering and spend forecasting.

Model fitting uses Spark ML, whose estimators train on partitioned data
(gradient steps and centre updates are distributed aggregations), so the
training set never has to fit on one machine.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.rates import exact_sum, ratio_or_zero
from adpulse.operators.rollups import daily_campaign_metrics as daily_metrics
from adpulse.plans.common import store, tables
from adpulse.plans.delivery import current_lines
from adpulse.session import checkpointed

AUDIENCE = ("age", "gender", "interest")


def conversion_features(lines: DataFrame) -> DataFrame:
    """Label (at least one approved sale) and delivery features of each ad line."""
    return lines.select(
        "ad_id",
        "report_date",
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in AUDIENCE],
        (F.col("approved_conversion") > 0).cast("int").alias("label"),
        F.log1p(F.greatest(F.col("impressions"), F.lit(0))).alias("log_impressions"),
        F.log1p(F.greatest(F.col("clicks"), F.lit(0))).alias("log_clicks"),
        F.log1p(F.greatest(F.col("spent"), F.lit(0.0))).alias("log_spent"),
        ratio_or_zero("clicks", "impressions").alias("ctr"),
    )


def conversion_pipeline() -> Pipeline:
    """One-hot audience columns plus log-scaled delivery, into a logistic regression."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in AUDIENCE]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in AUDIENCE], outputCols=[f"{c}_oh" for c in AUDIENCE], handleInvalid="keep")
    vec = VectorAssembler(
        inputCols=[f"{c}_oh" for c in AUDIENCE] + ["log_impressions", "log_clicks", "log_spent", "ctr"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*idx, enc, vec, lr])


def conversion_model(spark: SparkSession, source_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Probability that an ad line yields an approved sale, scored on held-out lines.

    Lines with ``ad_id % holdout_mod != 0`` train the model; every line with
    ``ad_id % holdout_mod == 0`` is scored.
    """
    st = store(spark)
    # Stored, because every fitting step reads the rows again.
    feats = st.read_version(st.replace("conversion_features", conversion_features(current_lines(spark, source_dir))))
    held = F.pmod(F.col("ad_id"), F.lit(holdout_mod)) == 0
    model = conversion_pipeline().fit(feats.where(~held))
    scored = model.transform(feats.where(held))
    return scored.select("ad_id", "report_date", "label", vector_to_array("probability")[1].alias("probability"))


def segment_clusters(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 11) -> DataFrame:
    """Audience segments (age, gender, interest) grouped by k-means on click, cost and conversion behaviour.

    Features per segment: click-through rate, cost per click and approved
    sales per click, standardised; k-means refines the centres over the
    segment rows in parallel.
    """
    seg = current_lines(spark, source_dir).groupBy(*AUDIENCE).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        exact_sum("spent").alias("spent"),
        F.sum("approved_conversion").alias("approved_conversion"),
    )
    seg = seg.withColumns(
        {
            "ctr": ratio_or_zero("clicks", "impressions"),
            "cost_per_click": ratio_or_zero("spent", "clicks"),
            "approved_per_click": ratio_or_zero("approved_conversion", "clicks"),
        }
    )
    seg = checkpointed(seg)  # few rows, which every refinement step reads again
    vec = VectorAssembler(inputCols=["ctr", "cost_per_click", "approved_per_click"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[vec, scale, km]).fit(seg)
    return model.transform(seg).select(
        *AUDIENCE, "impressions", "clicks", "spent", "approved_conversion", "ctr", "cost_per_click", "approved_per_click",
        F.col("cluster").cast("int").alias("cluster"),
    )


def forecast_daily_spend(daily: DataFrame, flights: DataFrame, last: _dt.date, horizon: int = 7) -> DataFrame:
    """Per campaign, the mean daily spend of its report days with figures, projected over the horizon.

    All report days with delivered rows up to ``last`` count (a day without rows is a day without
    figures, not a day without spend).  The forecast for each of the
    ``horizon`` days after ``last`` is that mean, and 0 outside the
    campaign's flight (``flights``: id, start_date, end_date).  On held-out
    days the mean beat both a zero forecast and a fitted linear trend, which
    sparse report days make noisy.  One aggregation per campaign.
    """
    recent = daily.where(F.col("report_date") <= F.lit(last))
    fit = recent.groupBy("xyz_campaign_id").agg(F.avg("spent").alias("level"), F.count(F.lit(1)).alias("days_observed"))
    days = F.explode(F.sequence(F.lit(last + _dt.timedelta(days=1)), F.lit(last + _dt.timedelta(days=horizon))))
    rows = fit.select("xyz_campaign_id", "level", "days_observed", days.alias("forecast_date"))
    rows = rows.join(flights.select("xyz_campaign_id", "start_date", "end_date"), "xyz_campaign_id", "left")
    outside = (F.col("start_date").isNotNull() & (F.col("forecast_date") < F.col("start_date"))) | (
        F.col("end_date").isNotNull() & (F.col("forecast_date") > F.col("end_date"))
    )
    return rows.select(
        "xyz_campaign_id", "forecast_date", F.when(outside, F.lit(0.0)).otherwise(F.greatest("level", F.lit(0.0))).alias("forecast_spent"),
        "level", "days_observed",
    )


def spend_forecast(spark: SparkSession, source_dir: str, horizon: int = 7) -> DataFrame:
    """Daily spend forecast per campaign for the ``horizon`` days after the last report day."""
    t = tables(spark, source_dir)
    daily = daily_metrics(current_lines(spark, source_dir)).where(F.col("xyz_campaign_id").isNotNull())
    last = daily.agg(F.max("report_date")).collect()[0][0]
    if last is None:
        return spark.createDataFrame([], "xyz_campaign_id long, forecast_date date, forecast_spent double, level double, days_observed long")
    return forecast_daily_spend(daily, t.campaigns, last, horizon)

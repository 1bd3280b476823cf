"""The ad-log models: staged logs, enriched logs and the two rollups.

Staged and enriched logs are narrow projections (no shuffle).  Each rollup is
a single hash aggregation: partial aggregates are combined map-side before the
shuffle, so a campaign holding a large share of the rows costs one partial row
per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.rates import (
    decimal_ratio,
    exact_sum,
    range_midpoint,
    ratio_if_positive,
    ratio_or_null,
    ratio_or_zero,
)
from adpulse.functions.text import gender_label, interest_text
from adpulse.schema import AD_LOG_COLUMNS

SEGMENT_KEYS = ("campaign_id", "fb_campaign_id", "age", "gender", "interest")


def staged_logs(staging: DataFrame) -> DataFrame:
    """Project staging onto the fixed eleven-column contract table.

    Gender is lower-cased once more (no strip), interest is text; extra and
    delivery columns are dropped.
    """
    cols = []
    for c in AD_LOG_COLUMNS:
        if c == "gender":
            cols.append(F.lower(F.col("gender")).alias("gender"))
        elif c == "interest":
            cols.append(interest_text(F.col("interest").cast("string")).alias("interest"))
        else:
            cols.append(F.col(c))
    return staging.select(*cols)


def campaign_metrics(staged: DataFrame, key: str = "xyz_campaign_id") -> DataFrame:
    """Per campaign: distinct ads, the five sums and a decimal click-through rate.

    ``ctr`` is Σclicks / Σimpressions in exact decimal arithmetic, rounded to
    four places, NULL when there were no impressions.  The distinct count is
    planned as two aggregations, the first keyed by (campaign, ad_id), which
    spreads a large campaign over many tasks.
    """
    agg = staged.groupBy(key).agg(
        F.count_distinct("ad_id").alias("total_ads"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        exact_sum("spent").alias("total_spent"),
        F.sum("total_conversion").alias("total_conversion"),
        F.sum("approved_conversion").alias("total_approved_conversion"),
    )
    return agg.withColumn("ctr", decimal_ratio("total_clicks", "total_impressions", 4))


def enriched_logs(staging: DataFrame) -> DataFrame:
    """Per-ad enrichment: rename the campaign id, label gender, add four columns.

    One row in, one row out.  ``click_rate`` and ``spent_rate`` are ratios ×100
    (divided first, then multiplied), ``reach`` the unscaled click-through
    rate; each is 0 when undefined.
    """
    out = staging.withColumnRenamed("xyz_campaign_id", "campaign_id")
    return out.withColumns(
        {
            "gender": gender_label("gender"),
            "age_mid": range_midpoint("age"),
            "click_rate": ratio_or_zero("clicks", "impressions") * 100,
            "spent_rate": ratio_or_zero("spent", "clicks") * 100,
            "reach": ratio_or_zero("clicks", "impressions"),
        }
    )


def segment_metrics(enriched: DataFrame, keys=SEGMENT_KEYS) -> DataFrame:
    """Per audience segment: sums and ratio-of-sums rates (not ×100, not rounded).

    NULL keys form groups.  Rates are 0 when the denominator is not positive.
    """
    agg = enriched.groupBy(*keys).agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        exact_sum("spent").alias("total_spent"),
        F.sum("total_conversion").alias("total_conversion"),
        F.sum("approved_conversion").alias("approved_conversion"),
    )
    rate = ratio_if_positive("total_clicks", "total_impressions")
    return agg.withColumns(
        {
            "click_rate": rate,
            "spent_rate": ratio_if_positive("total_spent", "total_clicks"),
            "reach": rate,
        }
    )


def daily_campaign_metrics(lines: DataFrame) -> DataFrame:
    """Per campaign and report day over current ad lines: ads, sums and a double ctr."""
    agg = lines.groupBy("xyz_campaign_id", "report_date").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        exact_sum("spent").alias("spent"),
        F.sum("total_conversion").alias("total_conversion"),
        F.sum("approved_conversion").alias("approved_conversion"),
    )
    return agg.withColumn("ctr", ratio_or_null("clicks", "impressions"))

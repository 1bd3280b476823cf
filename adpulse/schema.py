"""Column names, types and constant value sets of the ad-log record."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven ad-log columns, in the order of the ad-log contract table.
AD_LOG_COLUMNS = (
    "ad_id",
    "xyz_campaign_id",
    "fb_campaign_id",
    "age",
    "gender",
    "interest",
    "impressions",
    "clicks",
    "spent",
    "total_conversion",
    "approved_conversion",
)

ID_COLUMNS = ("ad_id", "xyz_campaign_id", "fb_campaign_id")

# The five measures: filled with 0 when missing, never negative after cleaning.
MEASURES = ("impressions", "clicks", "spent", "total_conversion", "approved_conversion")

# Columns that describe the delivery of a row rather than the ad line itself.
DELIVERY_COLUMNS = ("export_id", "report_date", "received_at")

DELIVERED_COLUMNS = AD_LOG_COLUMNS + DELIVERY_COLUMNS

# Key of an ad line: one ad with its audience, for one report day.
AD_LINE_KEY = ("ad_id", "report_date")

# Columns holding whole numbers in the ad-log record (ids, the interest code, counts).
INTEGER_COLUMNS = (
    "ad_id",
    "xyz_campaign_id",
    "fb_campaign_id",
    "interest",
    "impressions",
    "clicks",
    "total_conversion",
    "approved_conversion",
)

# Declared types of the delivered record (interest is still the numeric code).
DELIVERED_TYPES = {
    "ad_id": T.LongType(),
    "xyz_campaign_id": T.LongType(),
    "fb_campaign_id": T.LongType(),
    "age": T.StringType(),
    "gender": T.StringType(),
    "interest": T.LongType(),
    "impressions": T.LongType(),
    "clicks": T.LongType(),
    "spent": T.DoubleType(),
    "total_conversion": T.LongType(),
    "approved_conversion": T.LongType(),
    "export_id": T.LongType(),
    "report_date": T.DateType(),
    "received_at": T.TimestampType(),
}

DELIVERED_SCHEMA = T.StructType([T.StructField(c, DELIVERED_TYPES[c], True) for c in DELIVERED_COLUMNS])

# Accepted audience genders after cleaning, and the labels used by the enriched logs.
ACCEPTED_GENDERS = ("m", "f")
GENDER_LABELS = {"m": "Male", "f": "Female"}
OTHER_GENDER_LABEL = "Other"

# Text that stands for a missing interest code after cleaning.
MISSING_INTEREST = "NA"

# The usual missing-value tokens of a CSV reader without options (pandas' defaults).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

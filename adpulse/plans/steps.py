"""Single steps of the cleaning, modelling and checking chain, each runnable on its own.

Every job here runs one operator over the delivered ad logs (or over the
cleaned rows where the step needs them) and returns what that one step
produces, so a step can be inspected, tested or reused in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.rates import decimal_ratio, range_midpoint, ratio_if_positive, ratio_or_zero
from adpulse.functions.text import gender_label as label
from adpulse.functions.text import interest_text
from adpulse.operators import cleaning as cl
from adpulse.operators import quality as q
from adpulse.operators import rollups
from adpulse.plans.common import store, tables, write_staging
from adpulse.plans.sql_fragments import CLEANED, STAGED, big_sum, ctr_decimal, money_sum, strip
from adpulse.plans.staging import CAMPAIGN_METRICS_SQL, SEGMENT_METRICS_SQL
from adpulse.schema import AD_LOG_COLUMNS, DELIVERED_COLUMNS, ID_COLUMNS, MEASURES


def _logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).ad_logs


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return cl.clean_ad_logs(_logs(spark, source_dir))


# -- sources and sinks --------------------------------------------------------
def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered ad logs as stored."""
    return _logs(spark, source_dir)


def table_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a stored table twice from the delivered rows and read back the current version."""
    st = store(spark)
    st.replace("ad_logs_copy", _logs(spark, source_dir).limit(0))
    return st.read_version(st.replace("ad_logs_copy", _logs(spark, source_dir)))


def materialize_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the staged logs as a table and build the campaign rollup from the stored table."""
    st = store(spark)
    staged = st.read_version(st.replace("staged_logs_model", rollups.staged_logs(_clean(spark, source_dir))))
    return rollups.campaign_metrics(staged)


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept after cleaning, written and read back, for one staging load."""
    st = store(spark)
    version, rows_read = write_staging(st, _logs(spark, source_dir), "staging_audited")
    reread = st.read_version(version).count()
    return spark.createDataFrame(
        [(rows_read, version.rows, version.rows, reread)], "rows_read long, rows_kept long, rows_written long, rows_reread long"
    )


def ingest_ad_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows -> cleaned staging table (written), without de-duplication."""
    st = store(spark)
    version, _ = write_staging(st, _logs(spark, source_dir), "staging_ingested")
    return st.read_version(version)


# -- cleaning steps, one at a time ----------------------------------------------
def drop_empty_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cl.drop_empty_rows(_logs(spark, source_dir))


def fill_missing_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return cl.fill_missing_measures(_logs(spark, source_dir))


def drop_negative_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cl.drop_negative_rows(cl.fill_missing_measures(_logs(spark, source_dir)))


def clean_partial_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaning of a table that lacks ``spent`` and ``age``: their rules are skipped."""
    return cl.clean_ad_logs(_logs(spark, source_dir).drop("spent", "age"))


def normalize_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return cl.normalize_gender(_logs(spark, source_dir))


def trim_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return cl.trim_age(_logs(spark, source_dir))


def fill_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    return cl.fill_interest(_logs(spark, source_dir))


def rename_campaign_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir).withColumnRenamed("xyz_campaign_id", "campaign_id")


def project_ad_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir).select(*AD_LOG_COLUMNS)


# -- scalar expressions ------------------------------------------------------------
def lower_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return _logs(spark, source_dir).select("ad_id", "gender", F.lower("gender").alias("result"))


def interest_as_string(spark: SparkSession, source_dir: str) -> DataFrame:
    return _logs(spark, source_dir).select("ad_id", "interest", interest_text("interest").alias("result"))


def gender_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir).select("ad_id", "gender", label("gender").alias("result"))


def age_midpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    return _logs(spark, source_dir).select("ad_id", "age", range_midpoint("age").alias("result"))


def ad_click_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir).select("ad_id", "clicks", "impressions", (ratio_or_zero("clicks", "impressions") * 100).alias("result"))


def ad_spent_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir).select("ad_id", "spent", "clicks", (ratio_or_zero("spent", "clicks") * 100).alias("result"))


def ad_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir).select("ad_id", "clicks", "impressions", ratio_or_zero("clicks", "impressions").alias("result"))


def _campaign_sums(spark, source_dir):
    return rollups.staged_logs(_clean(spark, source_dir)).groupBy("xyz_campaign_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"), F.sum("spent").alias("spent")
    )


def campaign_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _campaign_sums(spark, source_dir)
    return s.select("xyz_campaign_id", "clicks", "impressions", decimal_ratio("clicks", "impressions").alias("result"))


def _segment_sums(spark, source_dir):
    return rollups.segment_metrics(rollups.enriched_logs(_clean(spark, source_dir)))


def segment_click_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _segment_sums(spark, source_dir)
    return s.select(*rollups.SEGMENT_KEYS, ratio_if_positive("total_clicks", "total_impressions").alias("result"))


def segment_spent_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _segment_sums(spark, source_dir)
    return s.select(*rollups.SEGMENT_KEYS, ratio_if_positive("total_spent", "total_clicks").alias("result"))


def segment_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _segment_sums(spark, source_dir)
    return s.select(*rollups.SEGMENT_KEYS, F.col("reach").alias("result"))


# -- aggregations -----------------------------------------------------------------
def campaign_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.campaign_metrics(rollups.staged_logs(_clean(spark, source_dir))).drop("total_ads", "ctr")


def campaign_distinct_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.staged_logs(_clean(spark, source_dir)).groupBy("xyz_campaign_id").agg(F.count_distinct("ad_id").alias("total_ads"))


def segment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segment_sums(spark, source_dir).drop("click_rate", "spent_rate", "reach")


def filtered_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """One number: staging rows whose clicks exceed their impressions."""
    df = _clean(spark, source_dir)
    return df.agg(F.count_if(F.col("clicks") > F.col("impressions")).alias("count"))


def duplicate_key_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.repeated_groups(_clean(spark, source_dir), ID_COLUMNS, "cnt")


# -- checks -------------------------------------------------------------------------
def _report(spark, df, checks) -> DataFrame:
    return q.run_checks(df, checks).report(spark)


def check_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every ad-log column of the delivered rows, as a check report."""
    return _report(spark, _logs(spark, source_dir), [q.not_null(c) for c in AD_LOG_COLUMNS])


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, _clean(spark, source_dir), [q.duplicate_keys(*ID_COLUMNS)])


def check_lower_bound(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows below 0 in each measure of the delivered rows (NULL passes), as a check report."""
    return _report(spark, _logs(spark, source_dir), [q.non_negative(m) for m in MEASURES])


def test_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows whose ad_id is NULL."""
    return _logs(spark, source_dir).where(F.col("ad_id").isNull())


def test_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.repeated_values(rollups.staged_logs(_clean(spark, source_dir)), "ad_id", "n_records")


def test_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.rejected_values(rollups.staged_logs(_clean(spark, source_dir)), "gender", ("m", "f"), "n_records")


def test_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows with negative clicks."""
    return _logs(spark, source_dir).where(F.col("clicks") < 0)


# Reference SQL (DuckDB) of the steps above.
_ALL = ", ".join(DELIVERED_COLUMNS)
_EMPTY = " AND ".join(f"({c} IS NULL OR isnan({c}))" if c == "spent" else f"{c} IS NULL" for c in AD_LOG_COLUMNS)
_FILL = ", ".join(
    (f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" if c == "spent" else f"coalesce({c}, 0) AS {c}")
    if c in MEASURES else c
    for c in DELIVERED_COLUMNS
)
TABLE_SCAN_SQL = f"SELECT {_ALL} FROM ad_logs"
TABLE_REPLACE_SQL = TABLE_SCAN_SQL
INGEST_AD_LOGS_SQL = CLEANED
DROP_EMPTY_ROWS_SQL = f"SELECT {_ALL} FROM ad_logs WHERE NOT ({_EMPTY})"
FILL_MISSING_MEASURES_SQL = f"SELECT {_FILL} FROM ad_logs"
DROP_NEGATIVE_ROWS_SQL = f"SELECT * FROM ({FILL_MISSING_MEASURES_SQL}) WHERE " + " AND ".join(f"{m} >= 0" for m in MEASURES)
NORMALIZE_GENDER_SQL = f"SELECT * REPLACE (lower({strip('gender')}) AS gender) FROM ad_logs"
TRIM_AGE_SQL = f"SELECT * REPLACE ({strip('age')} AS age) FROM ad_logs"
FILL_INTEREST_SQL = "SELECT * REPLACE (coalesce(CAST(interest AS VARCHAR), 'NA') AS interest) FROM ad_logs"
RENAME_CAMPAIGN_ID_SQL = f"SELECT * RENAME (xyz_campaign_id AS campaign_id) FROM ({CLEANED})"
PROJECT_AD_COLUMNS_SQL = f"SELECT {', '.join(AD_LOG_COLUMNS)} FROM ({CLEANED})"
LOWER_GENDER_SQL = "SELECT ad_id, gender, lower(gender) AS result FROM ad_logs"
INTEREST_AS_STRING_SQL = "SELECT ad_id, interest, coalesce(CAST(interest AS VARCHAR), 'NA') AS result FROM ad_logs"
GENDER_LABEL_SQL = f"""SELECT ad_id, gender, CASE WHEN gender = 'm' THEN 'Male' WHEN gender = 'f' THEN 'Female' ELSE 'Other' END AS result
FROM ({CLEANED})"""
AGE_MIDPOINT_SQL = f"""SELECT ad_id, age, CASE WHEN len(string_split(age, '-')) >= 2
  THEN (TRY_CAST({strip("string_split(age, '-')[1]")} AS DOUBLE) + TRY_CAST({strip("string_split(age, '-')[2]")} AS DOUBLE)) / 2 END AS result
FROM ad_logs"""
AD_CLICK_RATE_SQL = f"SELECT ad_id, clicks, impressions, coalesce(CAST(clicks AS DOUBLE) / NULLIF(impressions, 0), 0.0) * 100 AS result FROM ({CLEANED})"
AD_SPENT_RATE_SQL = f"SELECT ad_id, spent, clicks, coalesce(spent / NULLIF(clicks, 0), 0.0) * 100 AS result FROM ({CLEANED})"
AD_REACH_SQL = f"SELECT ad_id, clicks, impressions, coalesce(CAST(clicks AS DOUBLE) / NULLIF(impressions, 0), 0.0) AS result FROM ({CLEANED})"
CAMPAIGN_DISTINCT_ADS_SQL = f"SELECT xyz_campaign_id, count(DISTINCT ad_id) AS total_ads FROM ({STAGED}) GROUP BY xyz_campaign_id"
CAMPAIGN_TOTALS_SQL = f"""
SELECT xyz_campaign_id, {big_sum('impressions')} AS total_impressions, {big_sum('clicks')} AS total_clicks,
  {money_sum('spent')} AS total_spent, {big_sum('total_conversion')} AS total_conversion,
  {big_sum('approved_conversion')} AS total_approved_conversion
FROM ({STAGED}) GROUP BY xyz_campaign_id
"""
FILTERED_COUNT_SQL = f"SELECT count(*) FILTER (WHERE clicks > impressions) AS count FROM ({CLEANED})"
DUPLICATE_KEY_GROUPS_SQL = f"""
SELECT ad_id, xyz_campaign_id, fb_campaign_id, count(*) AS cnt FROM ({CLEANED})
GROUP BY ad_id, xyz_campaign_id, fb_campaign_id HAVING count(*) > 1
"""
CHECK_NULLS_SQL = " UNION ALL ".join(
    f"SELECT 'not_null' AS check_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ad_logs"
    for c in AD_LOG_COLUMNS
)
CHECK_DUPLICATE_KEYS_SQL = f"""
SELECT 'duplicate_keys' AS check_name, 'ad_id,xyz_campaign_id,fb_campaign_id' AS column_name, count(*) AS failures,
  count(*) = 0 AS passed FROM ({DUPLICATE_KEY_GROUPS_SQL})
"""
CHECK_LOWER_BOUND_SQL = " UNION ALL ".join(
    f"SELECT 'non_negative' AS check_name, '{m}' AS column_name, "
    f"count(*) FILTER (WHERE {m} < 0 AND NOT isnan(CAST({m} AS DOUBLE))) AS failures, "
    f"count(*) FILTER (WHERE {m} < 0 AND NOT isnan(CAST({m} AS DOUBLE))) = 0 AS passed FROM ad_logs"
    for m in MEASURES
)
TEST_NOT_NULL_SQL = f"SELECT {_ALL} FROM ad_logs WHERE ad_id IS NULL"
TEST_UNIQUE_SQL = f"SELECT ad_id, count(*) AS n_records FROM ({STAGED}) WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1"
TEST_ACCEPTED_VALUES_SQL = f"""
SELECT gender, count(*) AS n_records FROM ({STAGED}) WHERE gender IS NOT NULL AND gender NOT IN ('m', 'f') GROUP BY gender
"""
TEST_NON_NEGATIVE_SQL = f"SELECT {_ALL} FROM ad_logs WHERE clicks < 0"
CAMPAIGN_CTR_SQL = f"""
SELECT xyz_campaign_id, {big_sum('clicks')} AS clicks, {big_sum('impressions')} AS impressions,
  {ctr_decimal('SUM(clicks)', 'SUM(impressions)')} AS result
FROM ({STAGED}) GROUP BY xyz_campaign_id
"""
_SEGMENT_KEYS = "campaign_id, fb_campaign_id, age, gender, interest"
SEGMENT_CLICK_RATE_SQL = f"SELECT {_SEGMENT_KEYS}, click_rate AS result FROM ({SEGMENT_METRICS_SQL})"
SEGMENT_SPENT_RATE_SQL = f"SELECT {_SEGMENT_KEYS}, spent_rate AS result FROM ({SEGMENT_METRICS_SQL})"
SEGMENT_REACH_SQL = f"SELECT {_SEGMENT_KEYS}, reach AS result FROM ({SEGMENT_METRICS_SQL})"
SEGMENT_TOTALS_SQL = f"SELECT * EXCLUDE (click_rate, spent_rate, reach) FROM ({SEGMENT_METRICS_SQL})"
MATERIALIZE_MODEL_SQL = CAMPAIGN_METRICS_SQL
CLEAN_PARTIAL_SCHEMA_SQL = f"""
SELECT ad_id, xyz_campaign_id, fb_campaign_id, lower({strip('gender')}) AS gender,
  coalesce(CAST(interest AS VARCHAR), 'NA') AS interest, coalesce(impressions, 0) AS impressions,
  coalesce(clicks, 0) AS clicks, coalesce(total_conversion, 0) AS total_conversion,
  coalesce(approved_conversion, 0) AS approved_conversion, export_id, report_date, received_at
FROM ad_logs
WHERE NOT (ad_id IS NULL AND xyz_campaign_id IS NULL AND fb_campaign_id IS NULL AND gender IS NULL
           AND interest IS NULL AND impressions IS NULL AND clicks IS NULL AND total_conversion IS NULL
           AND approved_conversion IS NULL)
  AND coalesce(impressions, 0) >= 0 AND coalesce(clicks, 0) >= 0
  AND coalesce(total_conversion, 0) >= 0 AND coalesce(approved_conversion, 0) >= 0
"""
ROW_COUNT_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM ad_logs) AS rows_read, (SELECT count(*) FROM ({CLEANED})) AS rows_kept,
  (SELECT count(*) FROM ({CLEANED})) AS rows_written, (SELECT count(*) FROM ({CLEANED})) AS rows_reread
"""

"""Quality gates and the row-level and value-level failure listings behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.text import strip_ws
from adpulse.operators import quality as q
from adpulse.operators.cleaning import all_empty, any_negative, clean_ad_logs as clean
from adpulse.operators.rollups import staged_logs
from adpulse.plans.common import store, tables
from adpulse.plans.sql_fragments import CLEANED, STAGED, strip
from adpulse.schema import ACCEPTED_GENDERS, DELIVERED_COLUMNS, ID_COLUMNS, MEASURES

NOT_NULL_COLUMNS = tuple(c.column_name for c in q.CONTRACT_CHECKS if c.check_name == "not_null")


def _staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(tables(spark, source_dir).ad_logs)


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_logs(_staging(spark, source_dir))


def staging_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate 1 over the cleaned ad logs: seven checks, all run, with failure counts."""
    return q.run_checks(_staging(spark, source_dir), q.STAGING_CHECKS).report(spark)


def contract_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate 2 over the staged logs: the seventeen column contracts, with failure counts."""
    return q.run_checks(_staged(spark, source_dir), q.CONTRACT_CHECKS).report(spark)


def null_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged-log rows breaking each not-null contract, one row per (row, column)."""
    staged = _staged(spark, source_dir)
    return q.tag_failures(staged, {c: F.col(c).isNull() for c in NOT_NULL_COLUMNS})


def duplicate_ad_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each non-NULL ad_id found in more than one staged-log row, with its row count."""
    return q.repeated_values(_staged(spark, source_dir), "ad_id", "n_records")


def rejected_gender_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each non-NULL staged gender other than exactly m or f, with its row count."""
    return q.rejected_values(_staged(spark, source_dir), "gender", ACCEPTED_GENDERS, "n_records")


def negative_measure_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows with a negative measure, one row per (row, negative measure)."""
    ad_logs = tables(spark, source_dir).ad_logs
    tags = {m: F.coalesce(F.col(m) < 0, F.lit(False)) for m in MEASURES}
    return q.tag_failures(ad_logs, tags)


def duplicate_id_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """(ad, campaign, platform campaign) combinations in more than one staging row."""
    return q.repeated_groups(_staging(spark, source_dir), ID_COLUMNS, "cnt")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values, NaN and negative counts.

    Each column is read on its own and counted per value first, combined
    map-side; its profile is then taken from those counts.
    """

    def profile(f: T.StructField) -> DataFrame:
        value, n = F.col("value"), F.col("count")

        def rows_where(condition):
            return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

        is_float = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        return df.groupBy(F.col(f.name).alias("value")).count().agg(
            rows_where(F.lit(True)).alias("rows"),
            rows_where(value.isNull()).alias("nulls"),
            F.count(value).alias("distinct_values"),
            (rows_where(F.isnan(value)) if is_float else F.lit(0).cast("long")).alias("nan_values"),
            (rows_where(value < 0) if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("long")).alias("negative_values"),
        ).select(F.lit(f.name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, map(profile, df.schema.fields))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every delivered ad-log column."""
    return profile_columns(tables(spark, source_dir).ad_logs)


def quarantine_reason(df: DataFrame):
    """First reason a delivered row is set aside, or NULL when it is accepted."""
    g = F.lower(strip_ws(F.col("gender")))
    missing_id = F.col("ad_id").isNull() | F.col("xyz_campaign_id").isNull() | F.col("fb_campaign_id").isNull()
    return (
        F.when(all_empty(df), "all_empty")
        .when(any_negative(df), "negative_measure")
        .when(missing_id, "missing_id")
        .when(strip_ws(F.col("age")).isNull(), "missing_age")
        .when(g.isNull() | ~g.isin(*ACCEPTED_GENDERS), "bad_gender")
    )


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows that cleaning drops or that break a row-level contract, with the first reason.

    Writes the quarantined rows and the accepted rows (cleaned, as staging).
    """
    st = store(spark)
    ad_logs = tables(spark, source_dir).ad_logs
    reasoned = ad_logs.withColumn("reason", quarantine_reason(ad_logs))
    accepted = clean(reasoned.where(F.col("reason").isNull()).select(*DELIVERED_COLUMNS))
    st.replace("staging_accepted", accepted)
    return st.read_version(st.replace("quarantine", reasoned.where(F.col("reason").isNotNull())))


#: Conditions that hold for rows worth a look; a condition may use any column of the table it runs on.
ROW_CONDITIONS = (
    ("negative_spent", "spent < 0"),
    ("sale_without_click", "approved_conversion > 0 AND clicks = 0"),
    ("age_not_a_band", r"NOT age RLIKE r'\A([0-9]+-[0-9]+|[0-9]+\+)\z'"),
)


def custom_check_failures(spark: SparkSession, source_dir: str, table: str = "ad_logs", checks=ROW_CONDITIONS) -> DataFrame:
    """The rows of a source table for which a user's conditions hold, one row per (row, condition)."""
    t = tables(spark, source_dir)
    return q.failing_rows(t.ad_logs if table == "ad_logs" else t.table(table), checks)


# Reference SQL (DuckDB).
_GATE_ROW = "SELECT '{name}' AS check_name, '{col}' AS column_name, CAST(({expr}) AS BIGINT) AS failures"


def _gate_sql(source: str, checks) -> str:
    parts = []
    for c in checks:
        col = c.columns[0]
        if c.check_name == "not_null":
            expr = f"SELECT count(*) FROM {source} WHERE {col} IS NULL"
        elif c.check_name == "non_negative":
            expr = f"SELECT count(*) FROM {source} WHERE {col} < 0 AND NOT isnan(CAST({col} AS DOUBLE))"
        elif c.check_name == "unique":
            expr = f"SELECT count(*) FROM (SELECT {col} FROM {source} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
        elif c.check_name == "accepted_values":
            vals = ", ".join(f"'{v}'" for v in c.values)
            expr = f"SELECT count(DISTINCT {col}) FROM {source} WHERE {col} IS NOT NULL AND {col} NOT IN ({vals})"
        else:
            keys = ", ".join(c.columns)
            expr = f"SELECT count(*) FROM (SELECT {keys} FROM {source} GROUP BY {keys} HAVING count(*) > 1)"
        parts.append(_GATE_ROW.format(name=c.check_name, col=c.column_name, expr=expr))
    return f"SELECT *, failures = 0 AS passed FROM ({' UNION ALL '.join(parts)})"


STAGING_GATE_SQL = _gate_sql(f"({CLEANED})", q.STAGING_CHECKS)
CONTRACT_GATE_SQL = _gate_sql(f"({STAGED})", q.CONTRACT_CHECKS)

NULL_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, * FROM ({STAGED}) WHERE {c} IS NULL" for c in NOT_NULL_COLUMNS
)
DUPLICATE_AD_IDS_SQL = f"""
SELECT ad_id, count(*) AS n_records FROM ({STAGED}) WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1
"""
REJECTED_GENDER_VALUES_SQL = f"""
SELECT gender, count(*) AS n_records FROM ({STAGED}) WHERE gender IS NOT NULL AND gender NOT IN ('m', 'f') GROUP BY gender
"""
NEGATIVE_MEASURE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, * FROM ad_logs WHERE {m} < 0 AND NOT isnan(CAST({m} AS DOUBLE))" for m in MEASURES
)
DUPLICATE_ID_GROUPS_SQL = f"""
SELECT ad_id, xyz_campaign_id, fb_campaign_id, count(*) AS cnt FROM ({CLEANED})
GROUP BY ad_id, xyz_campaign_id, fb_campaign_id HAVING count(*) > 1
"""
_NUMERIC = {"ad_id", "xyz_campaign_id", "fb_campaign_id", "interest", "impressions", "clicks", "spent",
            "total_conversion", "approved_conversion", "export_id"}
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
      count(DISTINCT {c}) AS distinct_values,
      {"count(*) FILTER (WHERE isnan(" + c + "))" if c == "spent" else "CAST(0 AS BIGINT)"} AS nan_values,
      {"count(*) FILTER (WHERE " + c + " < 0" + (" AND NOT isnan(" + c + ")" if c == "spent" else "") + ")" if c in _NUMERIC else "CAST(NULL AS BIGINT)"} AS negative_values
    FROM ad_logs"""
    for c in DELIVERED_COLUMNS
)
QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN ad_id IS NULL AND xyz_campaign_id IS NULL AND fb_campaign_id IS NULL AND age IS NULL AND gender IS NULL
         AND interest IS NULL AND impressions IS NULL AND clicks IS NULL AND spent IS NULL
         AND total_conversion IS NULL AND approved_conversion IS NULL THEN 'all_empty'
    WHEN impressions < 0 OR clicks < 0 OR (spent < 0 AND NOT isnan(spent)) OR total_conversion < 0
         OR approved_conversion < 0 THEN 'negative_measure'
    WHEN ad_id IS NULL OR xyz_campaign_id IS NULL OR fb_campaign_id IS NULL THEN 'missing_id'
    WHEN {strip('age')} IS NULL THEN 'missing_age'
    WHEN lower({strip('gender')}) IS NULL OR lower({strip('gender')}) NOT IN ('m', 'f') THEN 'bad_gender'
  END AS reason FROM ad_logs)
WHERE reason IS NOT NULL
"""
CUSTOM_CHECK_FAILURES_SQL = """
SELECT 'negative_spent' AS check_name, * FROM ad_logs WHERE spent < 0 AND NOT isnan(spent)
UNION ALL SELECT 'sale_without_click', * FROM ad_logs WHERE approved_conversion > 0 AND clicks = 0
UNION ALL SELECT 'age_not_a_band', * FROM ad_logs WHERE NOT regexp_full_match(age, '[0-9]+-[0-9]+|[0-9]+\\+')
"""

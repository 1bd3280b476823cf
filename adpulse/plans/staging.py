"""The daily models: staging, staged logs, campaign metrics, enriched logs, segment metrics.

Each job rebuilds its table from the delivered ad logs and replaces the
previous version in the store; the previous version stays readable until
the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import rollups
from adpulse.operators.cleaning import clean_ad_logs as clean
from adpulse.plans.common import store, tables, write_staging
from adpulse.plans.sql_fragments import CLEANED, ENRICHED, STAGED, big_sum, ctr_decimal, money_sum
from adpulse.sources.csvfiles import read_ad_csv


def clean_ad_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered ad logs cleaned into the staging table (written, then returned)."""
    st = store(spark)
    version, _ = write_staging(st, tables(spark, source_dir).ad_logs)
    return st.read_version(version)


def load_csv_files(spark: SparkSession, path: str, table: str = "staging", multiline: bool = True) -> DataFrame:
    """Headed ad-log CSV files at ``path`` typed and cleaned into a staging table (written, then returned).

    A file that can't be read as ad logs fails the load and leaves the table as it was.  Quoted text may hold line breaks,
    for which each file is read in one task; files without any are split if ``multiline`` is false.
    """
    st = store(spark)
    # Stored first: cleaning refers to each column many times, and every reference would check and type its cell anew.
    typed = st.read_version(st.replace(f"{table}_csv_rows", read_ad_csv(spark, path, multiline)))
    version, _ = write_staging(st, typed, table)
    return st.read_version(version)


def staged_ad_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging projected onto the eleven-column contract table (written, then returned)."""
    st = store(spark)
    staged = rollups.staged_logs(clean(tables(spark, source_dir).ad_logs))
    return st.read_version(st.replace("staged_logs", staged))


def campaign_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: distinct ads, measure totals and a four-place decimal CTR (written)."""
    st = store(spark)
    staged = rollups.staged_logs(clean(tables(spark, source_dir).ad_logs))
    return st.read_version(st.replace("campaign_metrics", rollups.campaign_metrics(staged)))


def enriched_ad_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging with the campaign rename, gender label, age midpoint and per-ad rates (written)."""
    st = store(spark)
    enriched = rollups.enriched_logs(clean(tables(spark, source_dir).ad_logs))
    return st.read_version(st.replace("enriched_logs", enriched))


def segment_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per audience segment: measure totals and ratio-of-sums rates (written)."""
    st = store(spark)
    enriched = rollups.enriched_logs(clean(tables(spark, source_dir).ad_logs))
    return st.read_version(st.replace("segment_metrics", rollups.segment_metrics(enriched)))


# Reference SQL (DuckDB) of each job above.

CLEAN_AD_LOGS_SQL = CLEANED
STAGED_AD_LOGS_SQL = STAGED
CAMPAIGN_METRICS_SQL = f"""
SELECT xyz_campaign_id, CAST(count(DISTINCT ad_id) AS BIGINT) AS total_ads,
  {big_sum('impressions')} AS total_impressions, {big_sum('clicks')} AS total_clicks,
  {money_sum('spent')} AS total_spent, {big_sum('total_conversion')} AS total_conversion,
  {big_sum('approved_conversion')} AS total_approved_conversion,
  {ctr_decimal('SUM(clicks)', 'SUM(impressions)')} AS ctr
FROM ({STAGED}) GROUP BY xyz_campaign_id
"""
ENRICHED_AD_LOGS_SQL = ENRICHED
SEGMENT_METRICS_SQL = f"""
SELECT *, CASE WHEN total_impressions > 0 THEN CAST(total_clicks AS DOUBLE) / total_impressions ELSE 0.0 END AS click_rate,
  CASE WHEN total_clicks > 0 THEN total_spent / total_clicks ELSE 0.0 END AS spent_rate,
  CASE WHEN total_impressions > 0 THEN CAST(total_clicks AS DOUBLE) / total_impressions ELSE 0.0 END AS reach
FROM (
  SELECT campaign_id, fb_campaign_id, age, gender, interest,
    {big_sum('impressions')} AS total_impressions, {big_sum('clicks')} AS total_clicks,
    {money_sum('spent')} AS total_spent, {big_sum('total_conversion')} AS total_conversion,
    {big_sum('approved_conversion')} AS approved_conversion
  FROM ({ENRICHED}) GROUP BY ALL)
"""

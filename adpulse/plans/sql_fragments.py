"""SQL building blocks (DuckDB dialect) for the reference queries kept beside each job.

The reference queries state in plain SQL what a job returns; the test suite
runs them in DuckDB over the same Parquet tables and compares the results.
"""

from __future__ import annotations

from adpulse.functions.text import WHITESPACE

# The white-space set of ``strip_ws`` as a DuckDB expression.
WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


# Exact spend total (see ``exact_sum``).
def money_sum(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(28,6))) AS DOUBLE)"


def big_sum(expr: str) -> str:
    return f"CAST(SUM({expr}) AS BIGINT)"


# clean_ad_logs over ad_logs, as a sub-query.
CLEANED = f"""
SELECT ad_id, xyz_campaign_id, fb_campaign_id,
  {strip('age')} AS age,
  lower({strip('gender')}) AS gender,
  coalesce(CAST(interest AS VARCHAR), 'NA') AS interest,
  coalesce(impressions, 0) AS impressions,
  coalesce(clicks, 0) AS clicks,
  CASE WHEN spent IS NULL OR isnan(spent) THEN 0.0 ELSE spent END AS spent,
  coalesce(total_conversion, 0) AS total_conversion,
  coalesce(approved_conversion, 0) AS approved_conversion,
  export_id, report_date, received_at
FROM ad_logs
WHERE NOT (ad_id IS NULL AND xyz_campaign_id IS NULL AND fb_campaign_id IS NULL AND age IS NULL
           AND gender IS NULL AND interest IS NULL AND impressions IS NULL AND clicks IS NULL
           AND (spent IS NULL OR isnan(spent)) AND total_conversion IS NULL AND approved_conversion IS NULL)
  AND coalesce(impressions, 0) >= 0 AND coalesce(clicks, 0) >= 0
  AND (spent IS NULL OR isnan(spent) OR spent >= 0)
  AND coalesce(total_conversion, 0) >= 0 AND coalesce(approved_conversion, 0) >= 0
"""

STAGED = f"""
SELECT ad_id, xyz_campaign_id, fb_campaign_id, age, lower(gender) AS gender, interest,
  impressions, clicks, spent, total_conversion, approved_conversion
FROM ({CLEANED})
"""

ENRICHED = f"""
SELECT ad_id, xyz_campaign_id AS campaign_id, fb_campaign_id, age,
  CASE WHEN gender = 'm' THEN 'Male' WHEN gender = 'f' THEN 'Female' ELSE 'Other' END AS gender,
  interest, impressions, clicks, spent, total_conversion, approved_conversion,
  export_id, report_date, received_at,
  CASE WHEN len(string_split(age, '-')) >= 2
       THEN (TRY_CAST({strip("string_split(age, '-')[1]")} AS DOUBLE)
           + TRY_CAST({strip("string_split(age, '-')[2]")} AS DOUBLE)) / 2 END AS age_mid,
  coalesce(CAST(clicks AS DOUBLE) / NULLIF(impressions, 0), 0.0) * 100 AS click_rate,
  coalesce(CAST(spent AS DOUBLE) / NULLIF(clicks, 0), 0.0) * 100 AS spent_rate,
  coalesce(CAST(clicks AS DOUBLE) / NULLIF(impressions, 0), 0.0) AS reach
FROM ({CLEANED})
"""

# upsert_staging: current cleaned version of each ad line.
CURRENT_LINES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ad_id, report_date
    ORDER BY received_at DESC, export_id DESC, xyz_campaign_id DESC NULLS LAST, fb_campaign_id DESC NULLS LAST,
      age DESC NULLS LAST, gender DESC NULLS LAST, interest DESC NULLS LAST, impressions DESC NULLS LAST,
      clicks DESC NULLS LAST, spent DESC NULLS LAST, total_conversion DESC NULLS LAST,
      approved_conversion DESC NULLS LAST) AS rn
  FROM ({CLEANED}) c
  WHERE ad_id IS NOT NULL AND export_id IN (SELECT export_id FROM export_manifest)
) WHERE rn = 1
"""


def ctr_decimal(clicks: str, impressions: str) -> str:
    """Σclicks / Σimpressions rounded half up to 9 places, then to 4, in integer arithmetic."""
    q4 = (
        f"((2 * CAST({clicks} AS HUGEINT) * 1000000000 + {impressions}) // (2 * NULLIF({impressions}, 0)) + 50000)"
        " // 100000"
    )
    return f"CAST(CAST({q4} AS DECIMAL(34,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(34,4))"

"""The report's data model: ad-line facts with campaign, interest and audience dimensions.

Every dimension has a member for what is missing or unknown, so each fact finds
exactly one row of each dimension and totals stay whole.  The tables are
published only after their keys have been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import gender_label, strip_ws
from adpulse.operators import quality as q
from adpulse.operators.versions import latest_versions
from adpulse.plans.common import store, table_of, tables
from adpulse.plans.delivery import current_lines
from adpulse.plans.sql_fragments import CURRENT_LINES, strip
from adpulse.schema import MEASURES
from adpulse.sources.store import TableStore

UNKNOWN = "unknown"
DIMENSIONS = ("campaign", "interest", "audience")
REPORT_COLUMNS = ("ad_id", "report_date", "xyz_campaign_id", "advertiser", "campaign_name", "objective", "interest", "interest_name", "category", "age", "gender", *MEASURES)


def with_unknown(members: DataFrame, key: str) -> DataFrame:
    """``members`` and one more, whose other columns are null, for facts that belong to none of them."""
    blank = [F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in members.schema]
    return members.unionByName(members.sparkSession.range(1).select(*blank))


def audience_key() -> Column:
    """Gender label and age band as one text; a missing age leaves the label alone."""
    return F.concat(F.col("gender"), F.coalesce(F.concat(F.lit(":"), F.col("age")), F.lit("")))


def build_star(lines: DataFrame, campaigns: DataFrame, taxonomy: DataFrame) -> dict[str, DataFrame]:
    """The dimensions ``campaign``, ``interest`` and ``audience``, each keyed by ``<name>_key``, and the table ``facts``.

    A campaign listed twice keeps its latest record.
    """
    latest = latest_versions(campaigns, ["xyz_campaign_id"], ["updated_at"])
    campaign = latest.select(F.col("xyz_campaign_id").cast("string").alias("campaign_key"), "advertiser", strip_ws("campaign_name").alias("campaign_name"), "objective")
    named = taxonomy.where("interest is not null").groupBy("interest").agg(F.min(F.struct("interest_name", "category")).alias("names"))
    interest = named.select(F.col("interest").cast("string").alias("interest_key"), "names.interest_name", "names.category")
    labelled = lines.withColumn("gender", gender_label("gender"))
    audience = labelled.select("age", "gender").distinct().select(audience_key().alias("audience_key"), "age", "gender")

    facts = labelled.withColumn("audience_key", audience_key()).drop("age", "gender")
    for name, column, members in (("campaign", "xyz_campaign_id", campaign), ("interest", "interest", interest)):
        known = members.select(F.col(f"{name}_key").alias("known"))
        facts = facts.join(known, F.col(column).cast("string") == F.col("known"), "left").withColumn(f"{name}_key", F.coalesce("known", F.lit(UNKNOWN))).drop("known")
    keys = [f"{d}_key" for d in DIMENSIONS]
    return {
        "campaign": with_unknown(campaign, "campaign_key"),
        "interest": with_unknown(interest, "interest_key"),
        "audience": audience,
        "facts": facts.select("ad_id", "report_date", "xyz_campaign_id", "interest", *keys, *MEASURES),
    }


def check_star(star: dict[str, DataFrame]) -> None:
    """Raise ``ValueError`` if a dimension repeats or lacks a key, or a fact finds no member in one of them."""
    for name in DIMENSIONS:
        key = f"{name}_key"
        report = q.run_checks(star[name], [q.not_null(key), q.unique(key)])
        if not report.passed:
            raise ValueError(f"{name} dimension: keys are missing or repeated: {report.rows}")
        orphans = star["facts"].join(star[name], key, "left_anti").count()
        if orphans:
            raise ValueError(f"{orphans} facts have no row in the {name} dimension")


def publish_star(st: TableStore, star: dict[str, DataFrame], prefix: str = "report") -> dict[str, DataFrame]:
    """Write the dimensions, then the facts, check them as written, and return the stored tables."""
    written = {name: st.read_version(st.replace(f"{prefix}_{name}", star[name])) for name in (*DIMENSIONS, "facts")}
    check_star(written)
    return written


def looked_up(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact with the columns of its dimension rows."""
    rows = star["facts"]
    for name in DIMENSIONS:
        rows = rows.join(star[name], f"{name}_key")
    return rows.select(*REPORT_COLUMNS)


def report_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the facts and dimensions over current ad lines; returns the facts with their dimensions looked up."""
    t = tables(spark, source_dir)
    star = build_star(current_lines(spark, source_dir), t.campaigns, t.interest_taxonomy)
    return looked_up(publish_star(store(spark), star, table_of("report", source_dir)))


# Reference SQL (DuckDB).
REPORT_STAR_SQL = f"""
SELECT l.ad_id, l.report_date, l.xyz_campaign_id, c.advertiser, {strip('c.campaign_name')} AS campaign_name, c.objective,
  l.interest, i.interest_name, i.category, l.age,
  CASE WHEN l.gender = 'm' THEN 'Male' WHEN l.gender = 'f' THEN 'Female' ELSE 'Other' END AS gender,
  {', '.join('l.' + m for m in MEASURES)}
FROM ({CURRENT_LINES}) l LEFT JOIN campaigns c ON l.xyz_campaign_id = c.xyz_campaign_id
LEFT JOIN interest_taxonomy i ON l.interest = CAST(i.interest AS VARCHAR)
"""

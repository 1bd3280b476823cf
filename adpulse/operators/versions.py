"""Versions of ad lines: exact re-deliveries, latest versions and restatements.

An ad line is one ad with its audience for one report day, keyed by
(ad_id, report_date).  Exports deliver a line again when figures are restated,
with a later ``received_at``; identical re-deliveries also occur.

"Latest version" is an ordinary aggregation: the maximum of a struct that
starts with the ordering columns.  Most keys are delivered once, so rows are
dealt by key first and sorted and combined once, after that one shuffle.
Struct ordering puts NULL
first and NaN above every number, which is the tie-break order wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.cleaning import clean_ad_logs
from adpulse.operators.joins import semi_join
from adpulse.schema import AD_LINE_KEY, AD_LOG_COLUMNS, MEASURES

ORDER_COLUMNS = ("received_at", "export_id")


def drop_redelivered(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equals NULL, NaN equals NaN); restated versions stay."""
    return df.distinct()


def latest_versions(df: DataFrame, key=AD_LINE_KEY, order=ORDER_COLUMNS, day_shares: int | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` values, ties by the other columns in order.

    Rows with a NULL key column are left out.  Columns keep their order.
    ``day_shares`` leaves each report day's rows in so many tasks at most, for
    a table partitioned by day.
    """
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    not_null_key = None
    for k in key:
        cond = F.col(k).isNotNull()
        not_null_key = cond if not_null_key is None else not_null_key & cond
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    rows = df.where(not_null_key)
    if day_shares is None:
        agg = rows.repartition(*key).groupBy(*key).agg(best)
    else:
        rows = rows.withColumn("_share", F.pmod(F.hash(*key), F.lit(day_shares)))
        agg = rows.repartition("report_date", "_share").groupBy(*key, "_share").agg(best)
    return agg.select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def in_manifest(ad_logs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Delivered rows whose export is listed in the export manifest."""
    return semi_join(ad_logs, manifest, "export_id")


def current_ad_lines(ad_logs: DataFrame, manifest: DataFrame) -> DataFrame:
    """The current cleaned version of each ad line, as merging exports in delivery order gives.

    Rows of exports missing from the manifest are never applied.  Each row is
    cleaned first, so a version that cleaning drops never replaces a good one;
    rows with a NULL ad_id are not merged.  Among a key's cleaned rows the one
    with the latest ``received_at`` wins, ties by the higher export, then by
    the remaining columns in order.  Because "later replaces earlier" only
    depends on that order, one aggregation gives the same table as applying
    the exports one at a time.
    """
    return latest_versions(clean_ad_logs(in_manifest(ad_logs, manifest)))


def restatement_deltas(ad_logs: DataFrame) -> DataFrame:
    """Per ad line with two or more distinct versions: how the latest differs from the first.

    A version is a distinct combination of the eleven ad-log columns.  The
    first version is the earliest ``received_at`` (ties: lower export first),
    the latest the greatest (ties: higher export last).  Deltas are latest
    minus first; NULL when either side is NULL.
    """
    rest = [c for c in ad_logs.columns if c not in AD_LINE_KEY and c not in ORDER_COLUMNS]
    ordered = F.struct(*[F.col(c) for c in list(ORDER_COLUMNS) + rest])
    version = F.struct(*[F.col(c) for c in AD_LOG_COLUMNS])
    agg = (
        ad_logs.where(F.col("ad_id").isNotNull())
        .groupBy(*AD_LINE_KEY)
        .agg(
            F.count_distinct(version).alias("versions"),
            F.min(ordered).alias("_first"),
            F.max(ordered).alias("_last"),
        )
        .where(F.col("versions") >= 2)
    )
    deltas = {f"delta_{m}": F.col(f"_last.{m}") - F.col(f"_first.{m}") for m in MEASURES}
    return agg.select(
        *AD_LINE_KEY,
        "versions",
        F.col("_first.export_id").alias("first_export_id"),
        F.col("_last.export_id").alias("last_export_id"),
        *[v.alias(k) for k, v in deltas.items()],
    )

"""Cleaning of delivered ad-log rows into the staging table.

The steps follow the daily ingest: drop rows that are entirely empty, fill
missing measures with 0, drop rows with a negative measure, and tidy age,
gender and interest.  Everything is one narrow projection and one filter, so
the whole cleaning runs inside the scan stage with no shuffle.  Rules whose
column is absent are skipped (a missing measure is logged as a warning).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.text import interest_text, strip_ws
from adpulse.schema import AD_LOG_COLUMNS, MEASURES

log = logging.getLogger(__name__)


def _present(df: DataFrame, columns) -> list[str]:
    return [c for c in columns if c in df.columns]


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def all_empty(df: DataFrame, columns=AD_LOG_COLUMNS) -> Column:
    """True when every one of ``columns`` present in ``df`` is NULL."""
    cols = _present(df, columns)
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols]) if cols else F.lit(False)


def any_negative(df: DataFrame, measures=MEASURES) -> Column:
    """True when a measure is below 0 (NULL and NaN are not below 0)."""
    cols = _present(df, measures)
    if not cols:
        return F.lit(False)
    checks = []
    for c in cols:
        if _is_fractional(df, c):
            checks.append(F.coalesce(~F.isnan(F.col(c)) & (F.col(c) < 0), F.lit(False)))
        else:
            checks.append(F.coalesce(F.col(c) < 0, F.lit(False)))
    return reduce(lambda a, b: a | b, checks)


def drop_empty_rows(df: DataFrame, columns=AD_LOG_COLUMNS) -> DataFrame:
    """Drop rows in which all ad-log columns are missing (NULL or NaN); other columns do not count.

    The test for NULL stands apart because it reaches the Parquet scan; the one for NaN cannot.
    """
    cols = _present(df, columns)
    fractional = [c for c in cols if _is_fractional(df, c)]
    out = df.where(~all_empty(df, columns))
    if not fractional:
        return out
    held = [F.col(c).isNotNull() & ~F.isnan(c) if c in fractional else F.col(c).isNotNull() for c in cols]
    return out.where(reduce(lambda a, b: a | b, held))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; each inner space becomes ``_``.

    Raises when two names collide after normalization.
    """
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalization: {dup}")
    return df.toDF(*names)


def filled_measure(df: DataFrame, name: str) -> Column:
    """The measure with NULL (and NaN for floating columns) replaced by 0."""
    c = F.col(name)
    if _is_fractional(df, name):
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
    return F.coalesce(c, F.lit(0).cast(df.schema[name].dataType))


def fill_missing_measures(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Missing measures become 0; NaN counts as missing."""
    present = _present(df, measures)
    for m in measures:
        if m not in present:
            log.warning("measure column %r not found; skipping its rules", m)
    return df.withColumns({m: filled_measure(df, m) for m in present})


def drop_negative_rows(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Drop the whole row when any measure is below 0; zero stays.

    Written on the raw columns as ``c IS NULL OR c >= 0`` so the filter reaches
    the Parquet scan; NULL and NaN rows survive, as they do after filling.
    """
    present = _present(df, measures)
    if not present:
        return df
    keep = reduce(lambda a, b: a & b, [F.col(m).isNull() | (F.col(m) >= 0) for m in present])
    return df.where(keep)


def normalize_gender(df: DataFrame, missing_text: str | None = None) -> DataFrame:
    """Strip Unicode white space and lower-case; NULL stays NULL (or ``missing_text``)."""
    if "gender" not in df.columns:
        return df
    g = F.lower(strip_ws(F.col("gender").cast("string")))
    return df.withColumn("gender", F.coalesce(g, F.lit(missing_text)) if missing_text is not None else g)


def trim_age(df: DataFrame, missing_text: str | None = None) -> DataFrame:
    """Strip Unicode white space from the age band; nothing else is validated."""
    if "age" not in df.columns:
        return df
    a = strip_ws(F.col("age").cast("string"))
    return df.withColumn("age", F.coalesce(a, F.lit(missing_text)) if missing_text is not None else a)


def fill_interest(df: DataFrame) -> DataFrame:
    """Interest as text: the integer code as ``"15"``, ``"NA"`` when missing."""
    if "interest" not in df.columns:
        return df
    return df.withColumn("interest", interest_text("interest"))


def clean_ad_logs(df: DataFrame, missing_text: str | None = None) -> DataFrame:
    """Staging rows from delivered rows: every cleaning rule, in order, one stage.

    ``missing_text="nan"`` turns a missing age or gender into the text
    ``"nan"``, as older pandas-based loaders did; by default it stays NULL.
    Repeated rows stay repeated; columns keep their order.
    """
    out = drop_empty_rows(df)
    out = drop_negative_rows(out)
    out = fill_missing_measures(out)
    out = normalize_gender(out, missing_text)
    out = trim_age(out, missing_text)
    out = fill_interest(out)
    return out.select(*df.columns)

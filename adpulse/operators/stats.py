"""Statistics over grouped ad data, written as distributed aggregations.

Group statistics (means, variances, sums) are computed with ``groupBy`` and
joined back to the rows, never with a window over a whole group, so a group
holding a large share of the rows is still combined map-side.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import checkpointed


def with_group_stats(df: DataFrame, keys, stats: dict[str, Column]) -> DataFrame:
    """Join per-group aggregates ``stats`` back onto the rows of ``df``.

    The aggregated side has one row per group; adaptive execution broadcasts it
    when its measured size allows, else splits skewed partitions of the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg = df.groupBy(*keys).agg(*[c.alias(n) for n, c in stats.items()])
    return df.join(agg, keys, "left")


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """Two-sided standard normal tail probability 2·(1 − Φ(|z|)) = erfc(|z|/√2)."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2.0)) if x is not None and not pd.isna(x) else None).astype("float64")


def exact_median(df: DataFrame, key: str, value: str, accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``value`` per ``key`` without gathering a group into one task.

    1. ``percentile_approx`` brackets the middle ranks of each group (rank
       error at most n / ``accuracy``), giving a value range [lo, hi];
    2. one pass counts values below ``lo`` and the distinct values inside the
       range with their multiplicities (at most about 6·n/``accuracy`` values);
    3. the two middle order statistics are read off those small lists.

    Groups whose bracket does not hold the middle ranks (which the summary's
    guarantee rules out) are recomputed by a plain sort of that group.
    Returns ``key``, ``lines`` (the count) and ``median``.
    """
    eps = 3.0 / accuracy
    # The two columns are read three times below; a checkpoint in the shared
    # folder keeps the upstream plan from running three times.
    df = df.select(key, value).transform(checkpointed)
    bounds = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
    ).select(key, "lines", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")).transform(checkpointed)
    rows = df.join(bounds, key)
    inside = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    below = rows.groupBy(key).agg(F.count_if(F.col(value) < F.col("_lo")).alias("_below"))
    window_vals = rows.where(inside).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    packed = window_vals.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(value, "_n"))).alias("_vals"))
    joined = bounds.join(below, key).join(packed, key, "left")

    # 1-based middle ranks: r1 = floor((n + 1) / 2), r2 = floor(n / 2) + 1.
    r1 = F.floor((F.col("lines") + 1) / 2) - F.col("_below")
    r2 = F.floor(F.col("lines") / 2) + 1 - F.col("_below")
    cum = F.aggregate(
        F.col("_vals"),
        F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("a"), F.lit(None).cast("double").alias("b")),
        lambda acc, x: F.struct(
            (acc["seen"] + x["_n"]).alias("seen"),
            F.when(acc["a"].isNull() & (acc["seen"] + x["_n"] >= r1), x[value]).otherwise(acc["a"]).alias("a"),
            F.when(acc["b"].isNull() & (acc["seen"] + x["_n"] >= r2), x[value]).otherwise(acc["b"]).alias("b"),
        ),
    )
    solved = joined.withColumn("_m", cum).select(
        key, "lines", ((F.col("_m.a") + F.col("_m.b")) / 2).alias("median"), (r1 >= 1).alias("_ok1"),
        F.col("_m.b").isNotNull().alias("_ok2"),
    )
    solved = solved.transform(checkpointed)
    good = solved.where(F.col("_ok1") & F.col("_ok2")).select(key, "lines", "median")
    bad_keys = solved.where(~(F.col("_ok1") & F.col("_ok2"))).select(key)
    if bad_keys.limit(1).count() == 0:
        return good
    fallback = df.join(bad_keys, key, "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), F.median(value).alias("median")
    )
    return good.unionByName(fallback)

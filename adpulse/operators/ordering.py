"""Global ranks and running totals without funnelling rows through one task.

A window without a partition key moves every row to a single task.  Here the
rows are range-partitioned by the ordering columns instead, each row keeps the
number of its range, a checkpoint fixes both in the shared checkpoint folder,
and a window per range plus the sums of the ranges before it gives the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import checkpointed


def ranked_running_total(
    df: DataFrame,
    order: list[Column],
    value: str,
    rank_name: str = "rank",
    total_name: str = "running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based global ``rank`` by ``order`` and the running sum of ``value`` up to it.

    ``value`` is summed exactly (as ``decimal(38,6)``) so the last running
    total equals the overall total.  The order must be total (break ties).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exact = df.withColumn("_v", F.coalesce(F.col(value).cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)")))
    laid_out = exact.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).transform(checkpointed)
    # One row per range: a window over all of them stays as small as the partition count.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = laid_out.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_s"))
    offsets = ranges.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_before"),
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    so_far = F.sum("_v").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    ranked = laid_out.select("*", F.row_number().over(inside).alias("_pos"), so_far.alias("_cum")).join(offsets, "_range")
    return ranked.select(
        *df.columns,
        (F.col("_rows_before") + F.col("_pos")).alias(rank_name),
        (F.col("_sum_before") + F.col("_cum")).cast("double").alias(total_name),
    )

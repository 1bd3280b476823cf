"""Helpers the operators share: stored intermediate results and checked broadcasts."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import storage_root

BROADCAST_BYTES = 64 << 20


def scratch_path(spark: SparkSession, label: str) -> str:
    """A folder name of its own below the cluster's shared storage."""
    return f"{storage_root(spark)}/text_jobs/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, written to shared storage and read back.

    Cuts lineage: a lost executor repeats only its own reads.  The stored size is
    known to the optimizer, which picks join strategies from it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once everything computed from them is stored itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table._stored_at)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``rows`` at a time; then what the Python worker no longer uses goes back to the system.

    A worker serves many tasks and would otherwise keep as much as its largest one took.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def fits_broadcast(df: DataFrame, row_bytes: Column | int, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of the stored ``df``, at ``row_bytes`` each, take ``max_bytes`` in all at most."""
    size = df.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)).alias("bytes")).first()["bytes"]
    return (size or 0) <= max_bytes


def with_row_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (empty for null) and ``text_key``, which tells texts under one id apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the whole ``row``, whose own column names then can't clash with others."""
    return docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.struct("*").alias("row"))


def join_back(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``doc_id`` (null equals null) and ``text_key``; ``right`` has one row per pair."""
    right = right.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    return left.join(right, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")), how).drop("_doc_id", "_text_key")

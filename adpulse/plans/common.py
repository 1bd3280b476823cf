"""Shared plumbing of the jobs: source tables and the session's table store."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.cleaning import clean_ad_logs
from adpulse.session import warehouse_root
from adpulse.sources.store import TableStore, Version
from adpulse.sources.tables import AdTables

log = logging.getLogger("adpulse")


def tables(spark: SparkSession, source_dir: str) -> AdTables:
    return AdTables(spark, source_dir)


def store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_root(spark))


def table_of(name: str, source_dir: str) -> str:
    """The stored table that jobs on ``source_dir`` maintain under ``name``: the same one on every run, one per folder."""
    return f"{name}-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def write_staging(st: TableStore, ad_logs: DataFrame, table: str = "staging") -> tuple[Version, int]:
    """Clean delivered rows into the staging table; logs rows read and rows kept.

    Rows read is a count of the delivered rows (for a Parquet source, a
    footer-only count); rows kept is the written table's count.
    """
    version = st.replace(table, clean_ad_logs(ad_logs))
    rows_read = ad_logs.count()
    log.info("%s: %d rows read, %d rows kept", table, rows_read, version.rows)
    return version, rows_read

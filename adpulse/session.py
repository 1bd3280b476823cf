"""Spark session set-up and the shared storage location of a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC day boundaries, adaptive execution (runtime
# coalescing, skew splitting and broadcast conversion checked against real
# shuffle sizes) and Arrow for the few pandas hand-overs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "adpulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  Jobs that write tables or cut lineage
    need it; there is deliberately no machine-local fallback.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path:
        raise RuntimeError(
            "No shared storage folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder (lineage cut)."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession) -> str:
    """Folder of the versioned table store: ``adpulse.warehouse`` or ``<storage root>/warehouse``."""
    path = spark.conf.get("adpulse.warehouse", None)
    return path.rstrip("/") if path else storage_root(spark) + "/warehouse"

"""Access to the source tables of a deployment, stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.schema import DELIVERED_COLUMNS

SOURCE_TABLES = ("ad_logs", "export_manifest", "ad_exports", "campaigns", "interest_taxonomy")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class AdTables:
    """Named handles on the source tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def ad_logs(self) -> DataFrame:
        """Delivered ad-log rows, uncleaned, in the declared column order."""
        return self.table("ad_logs").select(*DELIVERED_COLUMNS)

    @property
    def export_manifest(self) -> DataFrame:
        return self.table("export_manifest")

    @property
    def ad_exports(self) -> DataFrame:
        return self.table("ad_exports")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @property
    def interest_taxonomy(self) -> DataFrame:
        return self.table("interest_taxonomy")

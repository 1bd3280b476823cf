"""Join helpers; Spark picks each join's strategy from measured sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys`` (an EXISTS filter)."""
    return df.join(keys.select(on), on, "left_semi").select(*df.columns)

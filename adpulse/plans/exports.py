"""Jobs over the raw CSV export files: header mapping, schema drift, typing and ingest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.cleaning import all_empty, clean_ad_logs as clean
from adpulse.plans.common import store, tables
from adpulse.schema import AD_LOG_COLUMNS
from adpulse.sources import exports as ex

log = logging.getLogger("adpulse")


def export_header_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw header field with its normalized column name, known and duplicate flags."""
    h = ex.headers(tables(spark, source_dir).ad_exports)
    exploded = h.select("export_file", "names", F.posexplode("raw_names").alias("p", "raw_name"))
    name = F.col("names")[F.col("p")]
    return exploded.select(
        "export_file",
        (F.col("p") + 1).cast("int").alias("position"),
        "raw_name",
        name.alias("column_name"),
        name.isin(*AD_LOG_COLUMNS).alias("known"),
        (F.size(F.filter("names", lambda x: x == name)) > 1).alias("duplicate"),
    )


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: expected columns missing, unexpected ones present, and reordering."""
    h = ex.headers(tables(spark, source_dir).ad_exports)
    expected = F.array(*[F.lit(c) for c in AD_LOG_COLUMNS])
    present_in_header_order = F.filter(F.array_distinct("names"), lambda x: F.array_contains(expected, x))
    present_in_expected_order = F.filter(expected, lambda x: F.array_contains(F.col("names"), x))
    out = h.select(
        "export_file",
        F.array_sort(F.array_except(expected, "names")).alias("missing_columns"),
        F.array_sort(F.array_distinct(F.filter("names", lambda x: ~F.array_contains(expected, x)))).alias("extra_columns"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
    )
    return out.withColumn(
        "drifted", (F.size("missing_columns") > 0) | (F.size("extra_columns") > 0) | F.col("reordered")
    )


def malformed_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files the ingest rejects, with the first malformed line and its problem."""
    return ex.malformed_files(ex.parsed_lines(tables(spark, source_dir).ad_exports))


def export_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted file and column: the type a schema-less reader would infer, and non-missing cells."""
    ad_exports = tables(spark, source_dir).ad_exports
    ok, rejected = ex.accepted_lines(ad_exports)
    pairs = F.transform(
        F.slice("names", 1, F.col("n_header")),
        lambda n, i: F.struct(n.alias("name"), F.get(F.col("fields"), i).alias("cell"), (i + 1).alias("pos")),
    )
    cells = ok.select("export_file", "names", F.explode(pairs).alias("nc"))
    # First occurrence of a name only, as the ingest maps it.
    cells = cells.where(F.array_position("names", F.col("nc.name")) == F.col("nc.pos"))
    v = ex.missing_to_null(F.col("nc.cell"))
    typed = cells.select("export_file", F.col("nc.name").alias("column_name"), v.alias("v"))
    agg = typed.groupBy("export_file", "column_name").agg(
        F.count("v").alias("non_missing"),
        F.coalesce(F.bool_and(F.when(F.col("v").isNotNull(), ex.is_integer(F.col("v")))), F.lit(True)).alias("_int"),
        F.coalesce(F.bool_and(F.when(F.col("v").isNotNull(), ex.is_number(F.col("v")))), F.lit(True)).alias("_num"),
    )
    # Columns without any data cell still get a row, also in files with only a header.
    h = ex.headers(ad_exports).join(rejected, "export_file", "left_anti").dropDuplicates(["export_file"])
    every = h.select("export_file", F.explode(F.array_distinct("names")).alias("column_name"))
    j = every.join(agg, ["export_file", "column_name"], "left")
    kind = (
        F.when(F.coalesce("non_missing", F.lit(0)) == 0, "double")
        .when(F.col("_int"), "bigint")
        .when(F.col("_num"), "double")
        .otherwise("string")
    )
    return j.select("export_file", "column_name", kind.alias("inferred_type"), F.coalesce("non_missing", F.lit(0)).cast("long").alias("non_missing"))


def staging_rows(lines: DataFrame) -> DataFrame:
    """Cleaned rows of data lines; a column that a file lacks stays NULL, cleaning fills only missing cells."""
    rows = clean(ex.typed_rows(lines).drop("line_no"))
    return rows.withColumns({c: F.when(~F.array_contains("absent", c), F.col(c)) for c in AD_LOG_COLUMNS}).drop("absent")


def parse_exports(ad_exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned staging rows of accepted files, rejected files with their first bad line)."""
    ok, rejected = ex.accepted_lines(ad_exports)
    return staging_rows(ok), rejected


def ingest_ad_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every raw export file into cleaned staging rows; files with a malformed line are rejected.

    Writes the staging table (replacing the previous version) and the list
    of rejected files; logs rows read, kept and written.
    """
    st = store(spark)
    ad_exports = tables(spark, source_dir).ad_exports
    ok, rejected = ex.accepted_lines(ad_exports)
    rejected_version = st.replace("rejected_exports", rejected)
    version = st.replace("export_staging", staging_rows(ok))
    log.info(
        "ingest: %d data lines read from accepted files, %d rows kept and written; %d files rejected",
        ok.count(), version.rows, rejected_version.rows,
    )
    return st.read_version(version)


def ingest_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: rows read, removed as empty, removed as negative, and written."""
    ad_exports = tables(spark, source_dir).ad_exports
    lines = ex.parsed_lines(ad_exports)
    rejected = ex.malformed_files(lines).select("export_file", F.lit(True).alias("rejected"))
    rows = ex.typed_rows(lines)
    empty = all_empty(rows)
    counts = rows.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(empty).alias("rows_empty"),
        F.count_if(~empty & ex.measures_negative(rows)).alias("rows_negative"),
    )
    files = ad_exports.select("export_file").distinct()
    j = files.join(counts, "export_file", "left").join(rejected, "export_file", "left")
    rej = F.coalesce("rejected", F.lit(False))
    read = F.coalesce("rows_read", F.lit(0).cast("long"))
    empty_n = F.coalesce("rows_empty", F.lit(0).cast("long"))
    neg_n = F.coalesce("rows_negative", F.lit(0).cast("long"))
    return j.select(
        "export_file",
        F.when(~rej, read).alias("rows_read"),
        F.when(~rej, empty_n).alias("rows_empty"),
        F.when(~rej, neg_n).alias("rows_negative"),
        F.when(rej, F.lit(0).cast("long")).otherwise(read - empty_n - neg_n).alias("rows_written"),
        rej.alias("rejected"),
    )

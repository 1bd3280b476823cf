"""Headed ad-log CSV files read with Spark's CSV reader and typed by the ad-log schema.

Every column is read as text (no sampling pass), header names are
normalized, the usual missing-value tokens become NULL, and the known
columns are cast by name: whole-number columns accept ``"12.0"`` but reject a
real fraction, and text in a numeric column is an error rather than a
silent NULL (which the cleaning would otherwise turn into 0).  Rows are checked
and typed in the one pass that reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.cleaning import normalize_headers
from adpulse.schema import INTEGER_COLUMNS
from adpulse.sources.exports import BOM, is_integer, is_number, missing_to_null, whole_number

# Written into the reader's null option so that only our own token list decides
# what is missing (an empty field stays an empty string until then).
_NO_NULL = "\u0000no-null\u0000"
# Where the reader keeps the text of a row whose fields don't match the header.
_ODD_ROW = "_odd_row"


def _problem(cells: DataFrame, fields: int) -> Column:
    """What is wrong with a row, as text; NULL for a good one."""
    # Fields end at commas outside quotes; a row with fewer fields than the header is completed with NULLs.
    bare = F.regexp_replace(_ODD_ROW, r'"(?:[^"]++|"")*+"', "")
    surplus = F.length(bare) - F.length(F.replace(bare, F.lit(","))) >= fields
    found = F.when(surplus, F.concat(F.lit("a row has more fields than the header: "), F.substring(_ODD_ROW, 1, 200)))
    for c in cells.columns:
        if c in INTEGER_COLUMNS or c == "spent":
            bad = whole_number(F.col(c)).isNull() if c in INTEGER_COLUMNS else ~is_number(F.col(c))
            expected = "whole number" if c in INTEGER_COLUMNS else "number"
            found = found.when(F.col(c).isNotNull() & bad, F.concat(F.lit(f"{c} is not a {expected}: "), F.substring(c, 1, 200)))
    return found


def read_ad_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read ad-log CSV file(s) at ``path`` into typed columns; unknown columns stay text.

    Any query on the result fails when a row has more fields than the header, or
    a numeric cell is not a number (or has a fraction in a whole-number column).
    ``multiline`` allows line breaks inside quoted fields, at the cost of
    reading each file in one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", _NO_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
    )
    header = reader.csv(path).columns
    schema = T.StructType([T.StructField(h, T.StringType()) for h in [*header, _ODD_ROW]])
    # Without pruning the reader sees, and compares, all fields of a row in every query.
    rows = reader.option("columnPruning", False).option("columnNameOfCorruptRecord", _ODD_ROW).schema(schema).csv(path)
    raw = normalize_headers(rows.toDF(*[h.lstrip(BOM) for h in header], _ODD_ROW))
    cells = raw.select(*[c if c == _ODD_ROW else missing_to_null(F.col(c)).alias(c) for c in raw.columns])
    problem = _problem(cells, len(header))
    checked = cells.where(F.when(problem.isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(True))
    typed = []
    for c in cells.columns[:-1]:
        if c in INTEGER_COLUMNS:
            typed.append(whole_number(F.col(c)).alias(c))
        elif c == "spent":
            typed.append(F.btrim(F.col(c), F.lit(" \t")).try_cast("double").alias(c))
        else:
            typed.append(F.col(c))
    return checked.select(*typed)


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Type a text column as a schema-less reader would: bigint, double or string (one aggregation).

    Missing-value tokens say nothing about a column's type.
    """
    aggs = []
    for c in df.columns:
        v = missing_to_null(F.col(c))
        aggs += [
            F.coalesce(F.bool_and(F.when(v.isNotNull(), is_integer(v))), F.lit(True)).alias(f"{c}__int"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(), is_number(v))), F.lit(True)).alias(f"{c}__num"),
            F.count(v).alias(f"{c}__n"),
        ]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in df.columns:
        if row[f"{c}__n"] == 0:
            out[c] = "double"
        elif row[f"{c}__int"]:
            out[c] = "bigint"
        elif row[f"{c}__num"]:
            out[c] = "double"
        else:
            out[c] = "string"
    return out

"""Raw CSV export files stored one text line per row (``export_file, line_no, line``).

Each file's lines in ``line_no`` order form one CSV file whose line 1 is the
header.  Files differ in column order, header spelling and columns present,
so fields are mapped to columns by header name, file by file:

* a line is split into fields with one regular expression (standard quoting,
  doubled quotes), evaluated JVM-side;
* the header of each file becomes one small row (normalized names and the
  position of every known column), joined to that file's data lines;
* cells equal to a usual missing-value token become NULL, numeric cells are
  validated and typed, and the rows are cleaned like delivered ad logs.

A file with a malformed line is rejected whole: problems are aggregated per
file (map-side, one partial row per file per task) and the rejected files
are removed with an anti-join, so no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import normalize_header
from adpulse.session import checkpointed
from adpulse.schema import AD_LOG_COLUMNS, INTEGER_COLUMNS, MEASURES, NA_TOKENS

# One CSV field preceded by its comma: a quoted field (doubled quotes inside)
# or an unquoted run without commas.  Possessive quantifiers keep long quoted
# notes from backtracking.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
BOM = "﻿"
EXTRA_COLUMNS = ("notes",)
NUMERIC_COLUMNS = INTEGER_COLUMNS + ("spent",)

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i)[+-]?(nan|inf|infinity)$"
# ASCII padding that a number may carry around it.
_PAD = " \t"


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, quotes removed and doubled quotes unescaped."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, 2, F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def missing_to_null(cell: Column) -> Column:
    """NULL for a missing-value token (compared exactly), else the cell."""
    return F.when(~cell.isin(*NA_TOKENS), cell)


def is_number(cell: Column) -> Column:
    return F.btrim(cell, F.lit(_PAD)).rlike(_NUMBER)


def is_integer(cell: Column) -> Column:
    return F.btrim(cell, F.lit(_PAD)).rlike(_INTEGER)


def whole_number(cell: Column) -> Column:
    """A numeric cell as BIGINT when it has no real fraction ("12.0" reads 12), else NULL."""
    t = F.btrim(cell, F.lit(_PAD))
    d = t.try_cast("decimal(38,18)")
    return F.coalesce(t.try_cast("long"), F.when(d == F.floor(d), d.try_cast("long")))


def headers(ad_exports: DataFrame) -> DataFrame:
    """One row per file: raw header fields, normalized names and known-column positions."""
    first = ad_exports.where(F.col("line_no") == 1).select(
        "export_file", split_fields(F.regexp_replace(F.col("line"), "^" + BOM, "")).alias("raw_names")
    )
    named = first.withColumn("names", F.transform("raw_names", lambda x: normalize_header(x)))
    pos = {f"_pos_{c}": F.array_position("names", c).cast("int") for c in AD_LOG_COLUMNS + EXTRA_COLUMNS}
    return named.withColumns(pos).withColumn("n_header", F.size("names"))


def data_lines(ad_exports: DataFrame) -> DataFrame:
    """Data lines (not the header, not blank) with their fields and their file's header."""
    body = ad_exports.where((F.col("line_no") > 1) & (F.btrim(F.col("line"), F.lit(_PAD)) != ""))
    body = body.select("export_file", "line_no", split_fields(F.col("line")).alias("fields"))
    return body.join(headers(ad_exports).transform(checkpointed), "export_file", "inner")


def cell(name: str) -> Column:
    """The cell of column ``name`` on a data line, NULL when absent or a missing token."""
    p = F.col(f"_pos_{name}")
    return F.when(p > 0, missing_to_null(F.get(F.col("fields"), p - 1)))


def with_cells(lines: DataFrame) -> DataFrame:
    """Data lines with one text cell per known column and, for numeric columns, its checks.

    Built in stages (cells, then checks and values) so each expression is
    evaluated once per line.
    """
    cells = lines.select(
        "export_file", "line_no", "fields", "names", "n_header",
        F.array_except(F.array(*[F.lit(c) for c in AD_LOG_COLUMNS]), "names").alias("absent"),
        *[cell(c).alias(f"_t_{c}") for c in AD_LOG_COLUMNS + EXTRA_COLUMNS],
    )
    checks = {}
    for c in NUMERIC_COLUMNS:
        t = F.col(f"_t_{c}")
        checks[f"_num_{c}"] = t.isNull() | is_number(t)
        checks[f"_v_{c}"] = whole_number(t) if c in INTEGER_COLUMNS else F.btrim(t, F.lit(_PAD)).try_cast("double")
    return cells.select("*", *[v.alias(k) for k, v in checks.items()])


def parsed_lines(ad_exports: DataFrame) -> DataFrame:
    """Every data line parsed once and stored, so that checks, types and rows all read the result."""
    return with_cells(data_lines(ad_exports)).transform(checkpointed)


def line_problem() -> Column:
    """Why a data line is malformed, or NULL: surplus_field, not_a_number, fraction (in that order).

    Expects the columns of :func:`with_cells`.
    """
    surplus = F.size("fields") > F.col("n_header")
    not_num = None
    fraction = None
    for c in NUMERIC_COLUMNS:
        bad = ~F.col(f"_num_{c}")
        not_num = bad if not_num is None else not_num | bad
        if c in INTEGER_COLUMNS:
            frac = F.col(f"_t_{c}").isNotNull() & F.col(f"_num_{c}") & F.col(f"_v_{c}").isNull()
            fraction = frac if fraction is None else fraction | frac
    return F.when(surplus, "surplus_field").when(not_num, "not_a_number").when(fraction, "fraction")


PROBLEMS = ("surplus_field", "not_a_number", "fraction")


def malformed_files(lines: DataFrame) -> DataFrame:
    """Files holding a malformed line (of :func:`parsed_lines`): the first such line and its problem.

    Each bad line is encoded as ``line_no * 4 + problem code`` so the first
    one per file is a plain ``min``: a hash aggregation combined map-side.
    """
    problem = line_problem()
    code = F.when(problem == PROBLEMS[0], 1).when(problem == PROBLEMS[1], 2).when(problem == PROBLEMS[2], 3)
    first = lines.groupBy("export_file").agg(F.min(F.col("line_no").cast("long") * 4 + code).alias("_k"))
    names = F.element_at(F.array(*[F.lit(p) for p in PROBLEMS]), (F.col("_k") % 4).cast("int"))
    return first.where(F.col("_k").isNotNull()).select(
        "export_file", (F.col("_k") / 4).cast("int").alias("first_bad_line"), names.alias("problem")
    )


def typed_rows(lines: DataFrame) -> DataFrame:
    """Typed ad-log rows (declared schema) of data lines, before cleaning; ``absent`` lists the columns their file lacks."""
    cols = []
    for c in AD_LOG_COLUMNS:
        cols.append(F.col(f"_v_{c}" if c in NUMERIC_COLUMNS else f"_t_{c}").alias(c))
    return lines.select("export_file", "line_no", *cols, F.col("_t_notes").alias("notes"), "absent")


def accepted_lines(ad_exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed lines of files without a malformed line, the rejected files)."""
    lines = parsed_lines(ad_exports)
    rejected = malformed_files(lines).transform(checkpointed)
    ok = lines.join(rejected.select("export_file"), "export_file", "left_anti")
    return ok, rejected


def measures_negative(df: DataFrame) -> Column:
    """A measure below 0 once missing measures count as 0 (NaN is not below 0)."""
    out = None
    for m in MEASURES:
        c = F.coalesce(F.col(m) < 0, F.lit(False))
        out = c if out is None else out | c
    return out

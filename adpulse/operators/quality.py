"""Declarative data-quality checks and gates.

A check counts failures; it passes when the count is 0.  Checks count
different units, as their definitions require:

* ``not_null`` and ``non_negative`` count rows;
* ``duplicate_keys`` counts key *groups* with more than one row (NULL keys
  group together), not surplus rows;
* ``unique`` counts distinct non-NULL values occurring more than once;
* ``accepted_values`` counts distinct non-NULL values outside the set.

``run_checks`` evaluates every row-level check (and the accepted-values
counts) in a single aggregation, i.e. one scan; each key-group check is one
more grouped aggregation with map-side partial counts, so a hot key is
combined before the shuffle.  Only the small report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.schema import ACCEPTED_GENDERS, ID_COLUMNS

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("failures", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


@dataclass(frozen=True)
class Check:
    """One check: its reported name and column, and how failures are counted."""

    check_name: str
    column_name: str
    kind: str  # "row", "accepted", "unique" or "groups"
    columns: tuple = ()
    values: tuple = ()
    min_value: float = 0.0
    condition: str = ""

    def failing_row(self, df: DataFrame) -> Column:
        """Predicate true on rows that break a row-level check."""
        if self.condition:
            return F.coalesce(F.expr(self.condition), F.lit(False))
        c = F.col(self.columns[0])
        if self.check_name == "not_null":
            return c.isNull()
        if self.check_name == "non_negative":
            # NULL passes; NaN is not below any bound.
            return F.coalesce(c < F.lit(self.min_value), F.lit(False))
        if self.kind == "accepted":
            return c.isNotNull() & ~c.isin(*self.values)
        raise ValueError(f"{self.check_name} is not a row-level check")


def not_null(column: str) -> Check:
    return Check("not_null", column, "row", (column,))


def non_negative(column: str, min_value: float = 0.0) -> Check:
    """Rows strictly below ``min_value`` fail; NULL passes; there is no upper bound."""
    return Check("non_negative", column, "row", (column,), min_value=min_value)


def failing_where(check_name: str, column: str, condition: str) -> Check:
    """Rows fail for which the SQL ``condition`` is true; ``column`` is only reported."""
    return Check(check_name, column, "row", condition=condition)


def unique(column: str) -> Check:
    return Check("unique", column, "unique", (column,))


def accepted_values(column: str, values) -> Check:
    return Check("accepted_values", column, "accepted", (column,), tuple(values))


def duplicate_keys(*columns: str) -> Check:
    return Check("duplicate_keys", ",".join(columns), "groups", tuple(columns))


# Gate 1, on staging: three not-null checks, one composite-key check, three range checks.
STAGING_CHECKS = (
    not_null("ad_id"),
    not_null("impressions"),
    not_null("clicks"),
    duplicate_keys(*ID_COLUMNS),
    non_negative("impressions"),
    non_negative("clicks"),
    non_negative("spent"),
)

# Gate 2, on the staged logs: the seventeen column contracts.
CONTRACT_CHECKS = (
    not_null("ad_id"),
    unique("ad_id"),
    not_null("xyz_campaign_id"),
    not_null("fb_campaign_id"),
    not_null("age"),
    not_null("gender"),
    accepted_values("gender", ACCEPTED_GENDERS),
    not_null("interest"),
    not_null("impressions"),
    non_negative("impressions"),
    not_null("clicks"),
    non_negative("clicks"),
    not_null("spent"),
    non_negative("spent"),
    non_negative("total_conversion"),
    not_null("approved_conversion"),
    non_negative("approved_conversion"),
)


def _require_columns(df: DataFrame, checks) -> None:
    missing = sorted({c for chk in checks for c in chk.columns if c not in df.columns})
    if missing:
        raise ValueError(f"columns required by the checks are missing: {missing}")


def repeated_groups(df: DataFrame, keys, count_name: str = "cnt") -> DataFrame:
    """Key groups with more than one row and their size; NULL keys group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def repeated_values(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with their row count."""
    return repeated_groups(df.where(F.col(column).isNotNull()), [column], count_name)


def rejected_values(df: DataFrame, column: str, values, count_name: str = "n_records") -> DataFrame:
    """Distinct non-NULL values outside ``values`` (case-sensitive) with their row count."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def failure_counts(df: DataFrame, checks) -> list[int]:
    """Failure count of each check, in order; row checks share one scan."""
    _require_columns(df, checks)
    aggs = {}
    for i, chk in enumerate(checks):
        if chk.kind == "row":
            aggs[i] = F.count_if(chk.failing_row(df))
        elif chk.kind == "accepted":
            aggs[i] = F.count_distinct(F.when(chk.failing_row(df), F.col(chk.columns[0])))
    counts: dict[int, int] = {}
    if aggs:
        row = df.agg(*[a.alias(f"c{i}") for i, a in aggs.items()]).collect()[0]
        counts.update({i: int(row[f"c{i}"] or 0) for i in aggs})
    for i, chk in enumerate(checks):
        if chk.kind == "unique":
            counts[i] = repeated_values(df, chk.columns[0]).count()
        elif chk.kind == "groups":
            counts[i] = repeated_groups(df, chk.columns).count()
    return [counts[i] for i in range(len(checks))]


@dataclass(frozen=True)
class GateResult:
    """Verdict of a gate and its per-check report rows."""

    rows: tuple
    passed: bool

    @property
    def failed_checks(self) -> int:
        return sum(1 for r in self.rows if not r[3])

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), REPORT_SCHEMA)


def run_checks(df: DataFrame, checks) -> GateResult:
    """Run every check (none is skipped after a failure) and AND the verdicts."""
    counts = failure_counts(df, checks)
    rows = tuple((c.check_name, c.column_name, n, n == 0) for c, n in zip(checks, counts))
    return GateResult(rows, all(r[3] for r in rows))


def tag_failures(df: DataFrame, tags: dict[str, Column], name: str = "column_name") -> DataFrame:
    """One output row per (input row, tag whose predicate holds), tag in column ``name`` first.

    The input is scanned once: rows matching no predicate are filtered out
    (the OR of the predicates reaches the scan), the rest are exploded over
    the matching tags.
    """
    any_match = reduce(lambda a, b: a | b, tags.values())
    tagged = F.filter(F.array(*[F.when(p, F.lit(t)) for t, p in tags.items()]), lambda x: x.isNotNull())
    return df.where(any_match).select(F.explode(tagged).alias(name), *df.columns)


def failing_rows(df: DataFrame, checks: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """``check_name`` and the columns of ``df`` for every row and check whose condition is true for it.

    A check is a name and any condition on a row, as SQL text or a column; false and null pass.  The rows are read once
    for all checks, each check's rows are the same whatever else is checked, and a repeated row is returned each time.
    A column of ``df`` called ``check_name`` gives way to the name of the check.
    """
    if not checks:
        return df.select(F.lit("").alias("check_name"), *[c for c in df.columns if c != "check_name"]).where(F.lit(False))
    conditions = [(name, F.coalesce(F.expr(c) if isinstance(c, str) else c, F.lit(False))) for name, c in checks]
    failed = F.filter(F.array(*[F.when(condition, F.lit(name)) for name, condition in conditions]), lambda x: x.isNotNull())
    kept = [F.col(f"`{c}`") for c in df.columns if c != "check_name"]
    return df.where(reduce(lambda a, b: a | b, [condition for _, condition in conditions])).select(F.explode(failed).alias("check_name"), *kept)

"""Rates with explicit division guards, and exact sums.

Three guards exist side by side because the ad-level, campaign-level and
segment-level rates treat a zero or missing denominator differently:

* ``ratio_or_zero``     - per ad: 0 when undefined (zero/NULL denominator, NULL numerator).
* ``ratio_or_null``     - reports: NULL when the denominator is 0 or NULL.
* ``ratio_if_positive`` - per segment: the ratio only when the denominator is > 0, else 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import strip_ws


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; 0.0 when the denominator is 0 or NULL or the numerator NULL."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den)), F.lit(0.0))


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den))


def ratio_if_positive(num: Column | str, den: Column | str) -> Column:
    """num / den when den > 0, else 0.0 (a NULL numerator over a positive den stays NULL)."""
    d = _c(den)
    return F.when(d > 0, _c(num).cast("double") / d).otherwise(F.lit(0.0))


def decimal_ratio(num: Column | str, den: Column | str, scale: int = 4) -> Column:
    """Exact decimal quotient, rounded half away from zero to 9 places and then to ``scale``.

    ``decimal(38,9) / bigint`` keeps nine places in Spark, so 3000 / 20000001
    gives 0.000150000 and then 0.0002, where a double quotient would give 0.0001.
    NULL when the denominator is 0.
    """
    return F.round(F.try_divide(_c(num).cast("decimal(38,9)"), _c(den)), scale)


def exact_sum(col: Column | str) -> Column:
    """Sum of a money column that does not depend on row order or partitioning.

    Values are summed as ``decimal(28,6)`` (micro-units) and the total is
    returned as a double, so every engine and every partitioning gives the same
    bits.  Amounts with more than six decimal places are rounded to six first.
    """
    return F.sum(_c(col).cast("decimal(28,6)")).cast("double")


def range_midpoint(col: Column | str, sep: str = "-", strict: bool = False) -> Column:
    """Mean of the first two ``sep``-separated parts of a band such as ``"30-34"`` -> 32.0.

    Parts are stripped of white space before they are read as numbers.  A band
    with fewer than two parts gives NULL.  A part that is not a number gives
    NULL, or raises when ``strict`` is true.
    """
    parts = F.split(_c(col), sep)
    lo, hi = strip_ws(F.get(parts, 0)), strip_ws(F.get(parts, 1))
    if strict:
        lo_n, hi_n = lo.cast("double"), hi.cast("double")
    else:
        lo_n, hi_n = lo.try_cast("double"), hi.try_cast("double")
    return F.when(F.size(parts) >= 2, (lo_n + hi_n) / 2)

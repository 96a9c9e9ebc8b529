"""Rounding and arithmetic with the exact semantics the reports promise.

Three rounding rules occur:

* SQL ``ROUND`` on numeric values sends halves away from zero (``half_away``);
  Spark's ``round`` does the same on the decimal form of a double.
* ``Math.round`` in dashboards sends halves up (``half_up_int`` = floor(x + 0.5)).
* Integer means truncate (``int_mean`` = sum div count).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_away(c: Column, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero, as a double."""
    return F.round(c, scale).cast("double")


def half_up_int(c: Column) -> Column:
    """floor(c + 0.5) as a long: rounding with halves up."""
    return F.floor(c + F.lit(0.5)).cast("long")


def intdiv(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def pct_exact(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole rounded to ``scale`` decimals, halves away from zero, exactly.

    Computed on integers, round(100 * 10^scale * part / whole) =
    (2 * 100 * 10^scale * part + whole) div (2 * whole), so that no binary
    floating point error can move a value across a threshold.  Null when either
    is null or the whole is not positive.  Operands are non-negative counters.
    """
    p = part.cast("decimal(38,0)")
    w = whole.cast("decimal(38,0)")
    q = intdiv(p * F.lit(2 * 100 * 10**scale) + w, w * F.lit(2))
    return F.when(
        w > 0, (q.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})").cast("double")
    )


def pct_2dp_exact(part: Column, whole: Column) -> Column:
    """``pct_exact`` at 2 decimals."""
    return pct_exact(part, whole, 2)


def int_mean(c: Column) -> Column:
    """Integer mean of the non-null values: sum div count, truncated; null when none."""
    cnt = F.count(c)
    return F.when(cnt > 0, intdiv(F.sum(c), cnt)).cast("int")


def micros_between(later: Column, earlier: Column) -> Column:
    """later - earlier in microseconds (long)."""
    return F.unix_micros(later) - F.unix_micros(earlier)

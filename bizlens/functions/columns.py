"""Column expressions shared by the analyses.

All of them compile to built-in Spark expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(col(c), digits)


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num, den, digits: int | None = None) -> Column:
    """``100 * num / den``, NULL on a zero divisor, optionally rounded."""
    v = F.try_divide(F.lit(100.0) * col(num).cast("double"),
                     col(den).cast("double"))
    return v if digits is None else F.round(v, digits)


def pct_or_zero(num, den, digits: int) -> Column:
    """Like :func:`pct` but 0 when the divisor is 0."""
    return F.coalesce(pct(num, den, digits), F.lit(0.0))


def norm_lower(c) -> Column:
    """Trim and lower-case a label."""
    return F.lower(F.trim(col(c)))


def norm_upper(c) -> Column:
    """Trim and upper-case a label."""
    return F.upper(F.trim(col(c)))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_when(cond: Column, value) -> Column:
    """Sum of ``value`` over rows where ``cond`` is true; NULL if none."""
    return F.sum(F.when(cond, col(value)))


def label_when(pairs, default=None) -> Column:
    """First matching condition wins: ``[(cond, label), ...]``."""
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


# ---- exact money arithmetic ------------------------------------------------
# Amounts carry two decimals.  Summing them as doubles makes the result
# depend on summation order, which differs between runs and partitionings;
# summing whole cents as longs is exact, and rounding a ratio of integers
# half away from zero with integer division is exact too.

def cents(c) -> Column:
    """A two-decimal amount as a whole number of cents."""
    return F.round(col(c) * 100).cast("long")


def half_up_div(a: Column, b: Column) -> Column:
    """``a / b`` for integers, rounded half away from zero to an integer;
    NULL when ``b`` is 0.  The products are wide decimals, so they don't
    overflow where the sums themselves fit."""
    a, b = a.cast("decimal(38,0)"), b.cast("decimal(38,0)")
    pos = F.call_function("div", a * 2 + b, b * 2)
    neg = -F.call_function("div", -a * 2 + b, b * 2)
    return F.when(b != 0, F.when(a >= 0, pos).otherwise(neg))


def sum_money(c, cond: Column | None = None) -> Column:
    """Exact sum of a two-decimal amount; NULL when no row qualifies."""
    v = cents(c) if cond is None else F.when(cond, cents(c))
    return F.sum(v) / 100.0


def mean_money(c, digits: int = 2, cond: Column | None = None) -> Column:
    """Exact mean of a two-decimal amount rounded half away from zero to
    ``digits`` places; NULL when no row qualifies."""
    v = cents(c) if cond is None else F.when(cond, cents(c))
    if digits >= 2:
        q = half_up_div(F.sum(v).cast("decimal(38,0)") * 10 ** (digits - 2), F.count(v))
    else:
        q = half_up_div(F.sum(v), F.count(v) * 10 ** (2 - digits))
    return q / float(10 ** digits)


def ratio_round(num, den, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` for integers, rounded half away from zero to
    ``digits`` places exactly; NULL when ``den`` is 0."""
    return half_up_div(col(num).cast("decimal(38,0)") * (scale * 10 ** digits), col(den)) / float(10 ** digits)

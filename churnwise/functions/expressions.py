"""Column expressions shared by the feature, scoring and report jobs.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.sources.schemas import PLAN_CODES


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO string and return a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals the way column rounding in NumPy does it:
    scale, round half to even, unscale.  (``bround`` rounds the decimal value
    and can differ in the last digit; ``round`` rounds halves up.)"""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def days_between(as_of, day: Column | str) -> Column:
    """Whole days from a date column to the as-of date; negative when later."""
    return F.datediff(_date(as_of), _col(day))


def floor_days_since(as_of, ts: Column | str) -> Column:
    """Floor of (midnight starting ``as_of`` minus a timestamp) in days.

    10:00 the day before gives 0; 10:00 on the as-of day gives -1.
    """
    t = _col(ts)
    whole = F.datediff(_date(as_of), F.to_date(t))
    has_time = F.to_date(t).cast("timestamp_ntz") != t.cast("timestamp_ntz")
    return (whole - F.when(has_time, 1).otherwise(0)).cast("int")


def safe_divide(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den``, or ``default`` when the divisor is null or 0."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def divisor_or_one(den: Column) -> Column:
    """A divisor whose zero is replaced by one."""
    return F.when(den == 0, F.lit(1)).otherwise(den)


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], keeping null as null (``least``/``greatest`` skip nulls)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c.cast("double"), F.lit(float(lo))), F.lit(float(hi))))


def trend_ratio(recent: Column, prior: Column, lo: float, hi: float) -> Column:
    """Recent over prior; 1.0 when either is missing or prior is 0; then clipped."""
    ratio = F.when(recent.isNull() | prior.isNull() | (prior == 0), F.lit(1.0)).otherwise(
        recent.cast("double") / prior.cast("double"))
    return clip(ratio, lo, hi)


def flag(cond: Column) -> Column:
    """A condition as 0/1, with null counted as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def plan_code(plan: Column | str) -> Column:
    """Ordinal code of a plan tier (exact text), null for anything else."""
    c = _col(plan)
    expr = None
    for name, code in PLAN_CODES.items():
        expr = (F.when(c == name, F.lit(code)) if expr is None
                else expr.when(c == name, F.lit(code)))
    return expr


def request_band(p: Column | str) -> Column:
    """Risk band of a scoring request: high at 0.7 or more, medium at 0.4 or more."""
    c = _col(p)
    return (F.when(c >= 0.7, "high").when(c >= 0.4, "medium")
            .when(c.isNotNull(), "low"))


def table_band(p: Column | str) -> Column:
    """Risk band of table scoring: low up to 0.4, medium up to 0.7, high above."""
    c = _col(p)
    return (F.when(c <= 0.4, "low").when(c <= 0.7, "medium")
            .when(c.isNotNull(), "high"))


def _date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(as_date(d))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

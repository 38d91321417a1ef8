"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_y(c: Column | str) -> Column:
    """A Y/N string flag as a boolean: exactly ``'Y'`` is true, all else false."""
    return col(c).eqNullSafe(F.lit("Y"))


def value_map(c: Column | str, mapping: Mapping, default=None, keep_unmatched: bool = False) -> Column:
    """Recode values with a ``CASE`` chain; unmatched values get ``default``
    (or keep their own value when ``keep_unmatched``)."""
    c = col(c)
    expr = None
    for k, v in mapping.items():
        cond = c == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    fallback = c if keep_unmatched else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def rank_of(c: Column | str, positions: Mapping[str, int]) -> Column:
    """Position of a label in an ordered list; unknown labels and NULL give NULL."""
    pairs = []
    for label, pos in positions.items():
        pairs += [F.lit(label), F.lit(pos)]
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        F.try_element_at(F.create_map(*pairs), c))


def one_of(c: Column | str, values: Iterable) -> Column:
    """``c IN (...)`` with NULL failing the test (returns false, not NULL)."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed), by date parts only."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", col(start), col(end)).cast("int")


def add_days(ts: Column | str, days: Column | str | int) -> Column:
    """``ts`` plus a number of days, keeping the time of day."""
    n = F.lit(days) if isinstance(days, int) else col(days)
    return F.timestamp_add("DAY", n, col(ts))


def month_start(ts: Column | str) -> Column:
    """The first instant of the month of ``ts``, as a zoneless timestamp."""
    return F.trunc(col(ts), "month").cast(T.TimestampNTZType())


def fiscal_year(ts: Column | str, start_month: int) -> Column:
    """Fiscal year of a date for years starting in ``start_month``: the calendar
    year, less one for the months before the start."""
    c = col(ts)
    return (F.year(c) - F.when(F.month(c) < start_month, 1).otherwise(0)).cast("int")


def floor_at(c: Column | str, minimum) -> Column:
    """Raise values below ``minimum`` to it; NULL stays NULL."""
    c = col(c)
    return F.when(c < F.lit(minimum), F.lit(minimum)).otherwise(c)


def round_money(c: Column | str, dtype: T.DecimalType = MONEY) -> Column:
    """Round a decimal half away from zero to cents and fix its type."""
    return F.round(col(c), 2).cast(dtype)


def ratio_2dp(num: Column | str, den: Column | str) -> Column:
    """``num / den`` for non-negative counts, rounded half up to 2 places, as a double.

    Computed from integers, ``floor((200 n + d) / 2d) / 100``, so the tie at a
    half cent is decided exactly rather than by binary floating point.
    """
    n, d = col(num).cast("long"), col(den).cast("long")
    return (F.floor((F.lit(200) * n + d) / (F.lit(2) * d)) / F.lit(100.0)).cast("double")


def run_date(as_of: dt.date | str | None) -> Column:
    """The report's run date: the given one, else today's date in the session zone."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None) -> dt.date | str | None:
    """An explicit run date wins; otherwise the ``hirelens.as_of`` setting; else None (today)."""
    if as_of is not None:
        return as_of
    configured = spark.conf.get("hirelens.as_of", None)
    return configured or None


def run_midnight(as_of: dt.date | str | None) -> Column:
    """The run date at midnight as a zoneless timestamp, for comparing with times."""
    return run_date(as_of).cast(T.TimestampNTZType())

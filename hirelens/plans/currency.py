"""Conversion of amounts to US dollars at effective-dated exchange rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.scalars import month_start, run_midnight
from hirelens.operators.joins import asof_join, effective_intervals

RATE = T.DecimalType(12, 6)
USD = "USD"


def usd_intervals(conversion_rate: DataFrame) -> DataFrame:
    """Validity intervals of the rates into US dollars, one series per source
    currency; repeated rows at one date keep the largest value."""
    to_usd = conversion_rate.where(F.col("target_currency_code") == USD)
    return effective_intervals(to_usd, "source_currency_code", "effective_date", ["value"])


def with_usd_rate(df: DataFrame, currency: Column | str, at: Column | str,
                  intervals: DataFrame, rate: str = "usd_rate",
                  matched_date: str | None = None, usd_is_one: bool = True) -> DataFrame:
    """Add the rate of ``currency`` into US dollars in force at time ``at``.

    The code is looked up trimmed and upper-cased. With ``usd_is_one``, a code
    that is exactly ``'USD'`` (as stored) gets rate 1 without a lookup; a code
    such as ``'usd'`` is looked up and, having no rate row, gets NULL. A NULL
    code, a NULL time or a time before the first rate gives NULL.
    ``matched_date`` names an optional column with the matched rate's date.
    """
    cur = F.col(currency) if isinstance(currency, str) else currency
    take = {"value": "_rate_value"}
    if matched_date:
        take["valid_from"] = matched_date
    joined = asof_join(df.withColumn("_rate_code", cur), F.upper(F.trim(F.col("_rate_code"))),
                       at, intervals, "source_currency_code", take)
    value = F.col("_rate_value").cast(RATE)
    if usd_is_one:
        value = F.when(F.col("_rate_code").eqNullSafe(USD), F.lit(1).cast(RATE)).otherwise(value)
    return joined.withColumn(rate, value).drop("_rate_value", "_rate_code")


def award_probe_time(hire_date: Column, created: Column, posted_at: Column,
                     as_of: dt.date | str | None) -> Column:
    """The time whose rate converts an award: the posting time for a start
    date after the run date, else the later of the month start of ``created``
    and the start date (a NULL start date being ignored)."""
    return (F.when(hire_date > run_midnight(as_of), posted_at)
            .otherwise(F.greatest(month_start(created), hire_date)))


def posted_at(posting_effective_date: Column, creation_date: Column) -> Column:
    """When a posting went live: its effective date, else its creation time."""
    return F.coalesce(posting_effective_date, creation_date)


def to_usd(amount: Column, rate: Column, dtype: T.DecimalType = T.DecimalType(18, 2)) -> Column:
    """``amount * rate`` computed exactly, rounded half away from zero to cents."""
    return F.round(amount * rate, 2).cast(dtype)

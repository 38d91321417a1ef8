"""Stored reports: rebuild a report in full and publish it as the new version
of its table, distributed and sorted by the report's key.

A rebuild is safe to stop and rerun: the new version becomes visible only
when every task has committed (see :mod:`hirelens.sources.tables`), and the
same inputs and run date produce the same table.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelens import jobs
from hirelens.sources.tables import replace_table

#: Reports kept as tables, with the key they are distributed and sorted by.
STORED: dict[str, tuple[Callable[..., DataFrame], list[str] | None]] = {
    "posting_submission_summary": (jobs.posting_submission_summary, ["job_posting_id"]),
    "hire_payment_table": (jobs.hire_payment_table, ["hire_id"]),
    "posting_usd_report": (jobs.posting_usd_report, ["job_posting_id"]),
    "raw_intake_validation": (jobs.raw_intake_validation, None),
    "award_report": (jobs.award_report, ["hire_message_id"]),
    "hire_report": (jobs.hire_report, ["hire_id"]),
}


def build(spark: SparkSession, name: str, root: str, as_of=None) -> DataFrame:
    """The report ``name`` over the tables under ``root``, as a DataFrame."""
    fn = STORED[name][0] if name in STORED else getattr(jobs, name)
    if as_of is not None and "as_of" in inspect.signature(fn).parameters:
        return fn(spark, root, as_of=as_of)
    return fn(spark, root)


def publish(spark: SparkSession, name: str, root: str, out: str, as_of=None,
            partitions: int | None = None) -> str:
    """Rebuild report ``name`` and publish it under ``out``; returns the new
    version's folder."""
    key = STORED.get(name, (None, None))[1]
    df = build(spark, name, root, as_of)
    return replace_table(df, out, key=key, sort=key, partitions=partitions)

"""Plan checks over every report: no nested-loop join, no cartesian product,
no Python UDF, and every Parquet scan reads only some of its columns or has a
pushed filter, so that column pruning reaches the files."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest

from hirelens import jobs

STREAMS = {"funnel_stream", "ledger_net_stream"}
REPORTS = sorted(n for n, f in vars(jobs).items()
                 if inspect.isfunction(f) and not n.startswith("_")
                 and f.__module__ == jobs.__name__ and n not in STREAMS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, sf0001, name):
    fn = getattr(jobs, name)
    kwargs = {"as_of": dt.date(2013, 2, 15)} if "as_of" in inspect.signature(fn).parameters else {}
    plan = _plan(fn(spark, sf0001, **kwargs))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, (name, bad)

"""Status history is dealt out by its number of rows, so a task's memory doesn't grow with the tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from conftest import table
from hirelens.operators import rows
from hirelens.plans import accounts, funnel


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 5)
    day = dt.datetime(2013, 1, 1)
    history = [dict(submission_status_history_id=i, submission_id=i // 3, status=("Unopened", "Phone Interview", "Rejected")[i % 3],
                    creation_date=day + dt.timedelta(days=i)) for i in range(60)]
    submission = [dict(submission_id=i, job_posting_id=i % 2, creation_date=day) for i in range(20)]
    return table(spark, "submission", *submission), table(spark, "submission_status_history", *history)


def dealt_to(df) -> set[str]:
    """The numbers of partitions over which rows are dealt by submission."""
    return set(re.findall(r"hashpartitioning\(submission_id#\d+L?, (\d+)\)", df._jdf.queryExecution().executedPlan().toString()))


def test_funnel_tasks_take_a_bounded_number_of_rows(tables):
    summary = funnel.posting_submission_summary(*tables)
    assert dealt_to(summary) == {"12"}
    assert [r.total_interviews for r in summary.collect()] == [10, 10]


def test_stay_tasks_take_a_bounded_number_of_rows(spark, tables):
    submission, history = tables
    posting = table(spark, "job_posting", *[dict(job_posting_id=i, company_id=7) for i in range(2)])
    stays = accounts.status_durations(history, submission, posting)
    assert dealt_to(stays) == {"12"}
    assert sorted((r.status, r.stays, r.mean_days) for r in stays.collect()) == [("Phone Interview", 20, 1.0), ("Unopened", 20, 1.0)]

"""Hiring funnel reports: reference SQL at two scales and on odd data, plus
hand-computed cases for the rules that are easy to get wrong."""

from __future__ import annotations

# People, companies, addresses, codes and amounts in the rows built below are made up for the tests.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from hirelens import jobs
from hirelens.plans import funnel
from hirelens.plans.sql import load
from hirelens.sources.schemas import SCHEMAS

WITH_SQL = ["submission_counts", "interview_funnel", "furthest_status",
            "current_furthest_status", "posting_submission_summary", "employer_funnel_rollup"]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), load(name))


def _subs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["submission"])


def _hist(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["submission_status_history"])


def ts(day, hour=0):
    return dt.datetime(2010, 1, day, hour)


def sub(sid, pid, status, day):
    return (sid, pid, 100 + sid, 7, None, None, None, status, ts(day), 1, None, ts(day))


def hist(hid, sid, status, day, hour=0):
    return (hid, sid, status, ts(day, hour), 1, None, ts(day, hour))


def test_summary_hand_case(spark):
    subs = _subs(spark, [
        sub(1, 10, "Phone Interview", 1),
        sub(1, 10, "Phone Interview", 1),          # exact repeat counts once
        sub(2, 10, "Rejected", 2),
        sub(3, 10, None, 3),
        sub(4, 20, "Unopened", 4),
    ])
    history = _hist(spark, [
        hist(1, 1, "Unopened", 1),
        hist(2, 1, "Phone Interview", 2),
        hist(2, 1, "Phone Interview", 2),          # repeat
        hist(3, 2, "In-Person Interview", 3),
        hist(4, 2, "Rejected", 4),
        hist(9, 2, "Offer Extended", 1),           # late row, early time
        hist(5, 3, "phone interview", 5),          # odd case: not a phone row
        hist(6, 4, "Unopened", 6),
    ])
    out = {r["job_posting_id"]: r.asDict() for r in
           funnel.posting_submission_summary(subs, history).collect()}
    p10, p20 = out[10], out[20]
    assert p10["submissions_total"] == 3
    assert p10["submissions_opened"] == 2            # NULL status is not opened
    assert p10["submissions_rejected"] == 1
    assert p10["submissions_unopened"] is None       # empty count is NULL
    assert p10["total_interviews"] == 2
    assert p10["phone_interviews"] == 1
    assert p10["in_person_interviews"] == 2
    assert p10["earliest_interview_date"] == ts(1)
    assert p10["furthest_status"] == "Offer Extended"
    assert p10["furthest_status_date"] == ts(1)
    assert p10["current_furthest_status"] == "Phone Interview"
    assert p10["active_interviews"] == 1
    assert p10["interview_rate"] == 0.67
    # No interview history: interview columns NULL, rate 0.
    assert p20["total_interviews"] is None and p20["active_interviews"] is None
    assert p20["interview_rate"] == 0.0
    assert p20["current_furthest_status"] == "Unopened"


def test_interview_rate_rounds_half_up(spark):
    rows = [sub(i, 1, "Unopened", 1) for i in range(1, 41)]
    hrows = [hist(i, i, "Phone Interview", 2) for i in range(1, 24)]
    out = funnel.posting_submission_summary(_subs(spark, rows), _hist(spark, hrows)).first()
    assert out["interview_rate"] == 0.58          # 23 / 40 = 0.575


def test_hot_posting_plan_has_no_window(spark, sf001):
    df = jobs.posting_submission_summary(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_approx_distinct_within_tolerance(spark, sf001):
    import os
    root = sf001
    got = {r[0]: r[1] for r in jobs.approx_distinct_candidates(spark, root).collect()}
    con = duck(root)
    exact = dict(con.execute(
        "SELECT p.company_id, count(DISTINCT s.candidate_id) FROM submission s "
        "JOIN job_posting p USING (job_posting_id) GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        tol = 0.03 * n if n >= 1000 else 30
        assert abs(got[k] - n) <= tol, (k, got[k], n)
    assert os.path.isdir(root)


def test_employer_rollup_law(spark, sf001):
    df = jobs.employer_funnel_rollup(spark, sf001)
    total = df.agg(F.sum("submissions_total")).first()[0]
    con = duck(sf001)
    want = con.execute("SELECT count(DISTINCT s.submission_id) FROM submission s "
                       "JOIN job_posting p USING (job_posting_id)").fetchone()[0]
    assert total == want

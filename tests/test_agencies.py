"""Agency and outlook reports against plain SQL, and people behind candidate records by brute force.

People and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from conftest import assert_same, duck, table
from hirelens import jobs
from hirelens.plans import agencies
from hirelens.plans.sql import load


@pytest.mark.parametrize("name", ["agency_monthly_statement", "stage_backlog_by_month", "expected_hires"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), load(name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_hire_is_reported_or_missing_with_a_reason(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    missing = {r.hire_id for r in jobs.hires_missing_from_report(spark, root).collect()}
    reported = {r.hire_id for r in jobs.hire_report(spark, root).select("hire_id").collect()}
    every = {r.hire_id for r in spark.read.parquet(f"{root}/hire.parquet").select("hire_id").collect()}
    assert missing | reported == every and not missing & reported


def test_scorecard_compares_agencies_on_the_same_postings(spark):
    company = table(spark, "company", *[dict(company_id=i, company_type_code=k) for i, k in [(1, "R"), (2, "R"), (3, "E")]])
    person = table(spark, "person", *[dict(person_id=10 + i, company_id=i) for i in (1, 2, 3)])
    subs = [(1, 5, 11), (1, 5, 11), (2, 5, 11), (3, 5, 12), (4, 5, 12), (5, 6, 12), (6, 6, 13), (7, 6, 99)]
    submission = table(spark, "submission", *[dict(submission_id=s, job_posting_id=p, recruiter_person_id=r) for s, p, r in subs])
    history = table(spark, "submission_status_history", dict(submission_id=3, status="Phone Interview"),
                    dict(submission_id=3, status="Hired"), dict(submission_id=4, status="phone interview"))
    hire = table(spark, "hire", *[dict(hire_id=h, submission_id=s) for h, s in [(100, 3), (101, 3), (102, 6)]])
    nets = spark.createDataFrame([(100, 5), (101, 7), (102, 9)], "hire_id long, recruiter_net_usd int")
    found = sorted(map(tuple, agencies.agency_scorecard(submission, history, person, company, hire, nets).collect()))
    assert found == [(1, 2, 1, 0, 0, 0.5, 0.0, None), (2, 3, 2, 1, 1, 0.5, 2.0, 5)]


def test_scorecard_law(spark, sf001):
    rows = jobs.agency_scorecard(spark, sf001, dt.date(2013, 7, 1)).collect()
    assert sum(r.hired for r in rows) == pytest.approx(sum(r.expected_hired for r in rows)) and len(rows) > 50


def test_candidates_linked_by_email_are_one_person(spark):
    dice = random.Random(3)
    rows = [(c, dice.choice([None, " ", f"P{dice.randrange(60)}@x.test", f" p{dice.randrange(60)}@X.test "]), dice.randrange(9))
            for c in range(80) for _ in range(dice.randrange(1, 3))] + [(200 + i, f"m{i // 2}@x.test", 1) for i in range(9)]
    rows += [(200 + i, f"m{(i + 1) // 2}@x.test", 2) for i in range(9)] + rows[:4]
    person = table(spark, "person", *[dict(person_id=p, company_id=p // 2) for p in range(7)])
    submission = table(spark, "submission", *[dict(submission_id=i, candidate_id=c, email=e, recruiter_person_id=p)
                                              for i, (c, e, p) in enumerate(rows)])
    lowest = {c: c for c, _, _ in rows}
    boxes = defaultdict(set)
    for c, email, _ in rows:
        if email and email.strip():
            boxes[email.strip().lower()].add(c)
    for _ in rows:
        for box in boxes.values():
            low = min(lowest[c] for c in box)
            lowest.update((c, low) for c in box)
    people, agents = defaultdict(set), defaultdict(set)
    for c, _, p in rows:
        people[lowest[c]].add(c)
        agents[lowest[c]] |= {p // 2} if p < 7 else set()
    want = sorted((c, low, len(people[low]), len(agents[low])) for c, low in lowest.items())
    assert sorted(map(tuple, agencies.candidate_identity(submission, person).collect())) == want

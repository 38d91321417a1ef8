"""Account roll-ups, receivables and stays in a status, worked out by hand and against plain SQL.

Companies, people and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from conftest import assert_same, duck, table
from hirelens import jobs
from hirelens.plans import accounts as A
from hirelens.plans.sql import load
from hirelens.sources.tables import read_current


def at(hour, day=1):
    return dt.datetime(2012, 1, day, hour)


def test_accounts_of_chains_and_loops(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 77, 5: 5, 6: 5, 10: 12, 11: 10, 12: 11, 13: 12, 14: 13, **{i: i - 1 for i in range(101, 140)}, 100: None}
    company = table(spark, "company", *[dict(company_id=i, parent_id=p) for i, p in parents.items()])
    found = dict(map(tuple, A.top_companies(company).collect()))
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, **dict.fromkeys(range(10, 15), 10), **dict.fromkeys(range(100, 140), 100)}


def test_rollup_counts_copies_once(spark):
    company = table(spark, "company", *[dict(company_id=i, parent_id=p, company_type_code="E") for i, p in [(1, None), (2, 1), (3, None)]])
    postings = table(spark, "job_posting", *[dict(job_posting_id=i, company_id=c) for i, c in [(10, 1), (11, 2), (12, 2), (13, 99)]])
    subs = table(spark, "submission", *[dict(submission_id=i, job_posting_id=p) for i, p in [(20, 10), (20, 10), (21, 11), (22, 13)]])
    hires = table(spark, "hire", *[dict(hire_id=i, submission_id=s) for i, s in [(30, 20), (31, 20), (32, 22)]])
    line = dict(transaction_type_id=6, account_chart_type_id=1, account_type_code="D", account_company_id=3)
    ledger = table(spark, "ledger_entry", *[line | dict(entry_id=e, submission_id=s, amount=Decimal(a)) for e, s, a in [
        (1, 21, "7.50"), (1, 21, "7.50"), (2, 20, "2.00"), (3, 22, "100.00")]])
    found = sorted(map(tuple, A.account_tree_rollup(company, postings, subs, hires, ledger).collect()))
    assert found == [(1, 2, 3, 2, Decimal("9.50")), (3, 1, 0, 0, None)]


def test_stays_follow_the_time_of_the_change(spark):
    rows = [(1, 1, "Unopened", at(0)), (2, 1, "Undecided", at(12)), (2, 1, "Undecided", at(12)), (3, 1, "Undecided", at(15)),
            (4, 1, "Hired", at(12, 3)), (99, 1, None, at(13)), (98, 1, "Unopened", at(0, 2)),  # the last one came late
            (5, 2, "Unopened", at(0)), (6, 3, "Unopened", at(0)), (7, 3, "Hired", at(6))]
    history = table(spark, "submission_status_history", *[
        dict(submission_status_history_id=i, submission_id=s, status=x, creation_date=t) for i, s, x, t in rows])
    subs = table(spark, "submission", *[dict(submission_id=s, job_posting_id=5) for s in (1, 1, 2)])
    postings = table(spark, "job_posting", dict(job_posting_id=5, company_id=8))
    found = sorted(map(tuple, A.status_durations(history, subs, postings).collect()))
    assert found == [(8, "Undecided", 1, 1, 0.5, 0.5), (8, "Unopened", 2, 1, 1.0, 1.5)]


def test_every_hire_is_reconciled_once(spark, tmp_path):
    hires = table(spark, "hire", *[dict(hire_id=i, submission_id=s, award=a and Decimal(a)) for i, s, a in [
        (1, 10, "5.00"), (2, 10, "6.00"), (3, 11, "1.00"), (4, 12, "1.00"), (5, 13, None)]])
    line = dict(account_chart_type_id=2, account_type_code="D", account_company_id=3)
    ledger = table(spark, "ledger_entry", *[line | dict(entry_id=e, submission_id=s, transaction_type_id=t, amount=a and Decimal(a))
                                            for e, s, t, a in [(1, 10, 40, "5.00"), (1, 10, 40, "5.00"), (2, 11, 35, "1.00"),
                                                               (3, 12, 6, None), (4, 13, 6, "1.00"), (5, 14, 6, "1.00")]])
    company = table(spark, "company", dict(company_id=3, company_type_code="E"))
    found = {(r.hire_id, r.submission_id): (r.outcome, r.difference) for r in A.hire_fee_reconciliation(hires, ledger, company).collect()}
    assert found == {(1, 10): ("Matched", 0), (2, 10): ("Different", 1), (3, 11): ("Not posted", None),
                     (4, 12): ("Unknown", None), (5, 13): ("Unknown", None), (None, 14): ("No hire", None)}


def test_what_does_not_agree_is_a_table_of_its_own(spark, sf0001, tmp_path):
    compared = jobs.hire_fee_reconciliation(spark, sf0001, str(tmp_path / "differences"))
    kept = read_current(spark, str(tmp_path / "differences"))
    assert kept.count() == compared.where("outcome != 'Matched'").count() > 0
    assert compared.where("hire_id IS NOT NULL").count() == spark.read.parquet(f"{sf0001}/hire.parquet").count()


@pytest.mark.parametrize("name", ["status_durations", "receivables_aging", "duplicate_candidate_claims"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if name == "receivables_aging":
        for as_of in (dt.date(2010, 3, 1), dt.date(2013, 7, 1)):
            found = jobs.receivables_aging(spark, root, as_of)
            assert_same(found, duck(root), load(name), as_of)
            bands = found.columns[4:]
            assert found.where(f"unpaid_amount != {' + '.join(bands)}").count() == 0
    else:
        assert_same(getattr(jobs, name)(spark, root), duck(root), load(name))

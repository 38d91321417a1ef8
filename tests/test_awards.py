"""Award reports: reference SQL at sf0.01 and on odd data, with several run
dates for the date-dependent ones, plus hand-built cases."""

from __future__ import annotations

# People, companies, addresses, codes and amounts in the rows built below are made up for the tests.

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from hirelens.plans.ledger import award_transaction_nets
from hirelens import jobs
from hirelens.operators.joins import party_interval_matches
from hirelens.plans import awards
from hirelens.plans.sql import load
from hirelens.sources.schemas import SCHEMAS

PLAIN = ["award_reply_pairs", "first_accepted_award", "award_acceptance_by_employer",
         "symmetric_contract_match", "commission_rate", "retainer_paid", "placement_type",
         "rate_asof_lookup"]
DATED = ["hire_fx_conversion", "fx_reported_rate", "award_fee"]
# Run dates in February, April and July, and one before most start dates.
RUN_DATES = [dt.date(2013, 2, 15), dt.date(2012, 4, 1), dt.date(2011, 7, 20)]


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_symmetric_match_equals_or_join(spark, sf001):
    """The exploded equi-join equals the plain OR join, deduplicated."""
    rows = awards.award_rows(*(spark.read.parquet(f"{sf001}/{t}.parquet") for t in
                               ["hire_message", "message", "submission", "job_posting", "person"]))
    contract = spark.read.parquet(f"{sf001}/contract.parquet")
    fast = party_interval_matches(rows, "hire_message_id", "sub_created",
                                  ["posting_company_id", "hiring_manager_person_id"],
                                  ["recruiter_person_id", "recruiter_company_id"],
                                  contract, symmetric=True)
    a, c = rows.alias("a"), contract.alias("c")
    A = [F.col("a.posting_company_id"), F.col("a.hiring_manager_person_id")]
    B = [F.col("a.recruiter_person_id"), F.col("a.recruiter_company_id")]
    src, tgt = F.col("c.source_party_id"), F.col("c.target_party_id")
    cond = (((src.isin(A)) & (tgt.isin(B))) | ((tgt.isin(A)) & (src.isin(B)))) & \
        (F.col("c.start_date") <= F.col("a.sub_created")) & (F.col("a.sub_created") <= F.col("c.end_date"))
    slow = a.join(c, cond).select("a.hire_message_id", "c.contract_id").distinct()
    assert sorted(fast.collect()) == sorted(slow.collect())
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def _hm(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["hire_message"])


def _msg(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["message"])


def t(day):
    return dt.datetime(2011, 5, day, 9)


def test_first_accepted_hand_case(spark):
    hm = _hm(spark, [
        (1, 101, 7, None, None, None, None, None),
        (2, 102, 7, None, None, None, None, None),   # same request time, higher id
        (3, 103, 7, None, None, None, None, None),   # earlier but only declined
        (4, 104, 8, None, None, None, None, None),   # request message missing
    ])
    msg = _msg(spark, [
        (101, None, 1, 2, t(5), None), (102, None, 1, 2, t(5), None), (103, None, 1, 2, t(1), None),
        (201, 101, 2, 1, t(9), "A"), (202, 101, 2, 1, t(7), "A"), (203, 102, 2, 1, t(6), "A"),
        (204, 103, 2, 1, t(2), "D"), (205, 104, 2, 1, t(3), "A"),
    ])
    got = {r["submission_id"]: r for r in awards.first_accepted_award(hm, msg).collect()}
    assert got[7]["hire_message_id"] == 1 and got[7]["accepted_date"] == t(7)
    assert got[8]["hire_message_id"] == 4 and got[8]["request_date"] is None


def test_reply_pairs_keep_unanswered_and_double_replies(spark):
    hm = _hm(spark, [(1, 101, 7, None, None, None, None, None),
                     (2, 102, 7, None, None, None, None, None)])
    msg = _msg(spark, [(101, None, 1, 2, t(1), None), (102, None, 1, 2, t(1), None),
                       (201, 101, 2, 1, t(2), None), (202, 101, 2, 1, t(3), "A")])
    got = sorted((r[0], r[1], r[4]) for r in awards.award_reply_pairs(hm, msg).collect())
    assert got == [(1, 201, "Pending"), (1, 202, "A"), (2, None, "Pending")]


def test_net_split_estimates_add_up(spark, sf001):
    """Without a retainer or a posted amount, employer = recruiter + platform
    before rounding, so the rounded values differ by at most a cent."""
    df = jobs.award_net_split(spark, sf001, as_of=dt.date(2013, 1, 1))
    rows = df.where((F.col("award_response") != "A")).collect()
    assert rows
    checked = 0
    for r in rows:
        if None in (r["employer_net"], r["recruiter_net"], r["platform_net"]):
            continue
        diff = r["employer_net"] - r["recruiter_net"] - r["platform_net"]
        assert abs(diff) <= Decimal("0.01"), r
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("as_of", RUN_DATES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_net_split_matches_reference_sql(spark, as_of, folder):
    root = _root(folder)
    assert_same(jobs.award_net_split(spark, root, as_of=as_of), duck(root),
                load("award_net_split"), as_of)


def test_posted_nets_count_unmarked_lines_against_the_credit_side(spark):
    """Worked by hand: only ``C`` lines add to the platform and recruiter nets. Made-up rows."""
    ledger = spark.createDataFrame(
        [(1, 7, 6, 50, "C", 4200, Decimal("100.00")), (2, 7, 6, 50, None, 4200, Decimal("30.00")),
         (3, 7, 6, 60, "C", 1100, Decimal("10.00")), (4, 7, 6, 60, None, 1100, Decimal("25.00")),
         (5, 7, 6, 50, "D", 1100, Decimal("5.00")), (6, 7, 6, 50, None, 1100, Decimal("2.00"))],
        "entry_id long, transaction_id long, transaction_type_id int, account_company_id long,"
        " account_type_code string, chart_lookup_id int, amount decimal(18,2)")
    company = spark.createDataFrame([(50, "E"), (60, "R")], "company_id long, company_type_code string")
    row = award_transaction_nets(ledger, company).first()
    assert (row.posted_platform_net, row.posted_recruiter_net, row.posted_employer_net) == (
        Decimal("70.00"), Decimal("-15.00"), Decimal("3.00"))

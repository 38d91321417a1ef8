"""Hire, payment and ledger reports: reference SQL at sf0.01 and on odd data,
with run dates in February, April and July, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_holds, assert_same, duck
from hirelens import jobs
from hirelens.functions.scalars import elapsed_days, fiscal_year
from hirelens.plans.sql import load

PLAIN = ["contract_interval_match", "vendor_terms", "payment_timeliness",
         "adjusted_payment_status", "hire_payment_table", "payment_late_rate_by_employer",
         "hire_cycle_times", "fiscal_year_of_start", "latest_placement_transaction",
         "employer_spend", "revenue_modified_flag"]
DATED = ["period_award_buckets", "hire_ledger_nets"]
RUN_DATES = [dt.date(2013, 2, 15), dt.date(2012, 4, 1), dt.date(2011, 7, 20)]


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("name", DATED)
@pytest.mark.parametrize("as_of", RUN_DATES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dated_matches_reference_sql(spark, name, as_of, folder):
    root = _root(folder)
    assert_same(getattr(jobs, name)(spark, root, as_of=as_of), duck(root), load(name), as_of)


def test_elapsed_days_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2010, 3, 1, 23), dt.datetime(2010, 3, 2, 1)),
         (dt.datetime(2010, 3, 5, 23), dt.datetime(2010, 3, 2, 1)),
         (dt.datetime(2010, 3, 1, 1), dt.datetime(2010, 3, 3, 1)),
         (None, dt.datetime(2010, 3, 3, 1))], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(elapsed_days("a", "b")).collect()]
    assert got == [0, -3, 2, None]


def test_fiscal_year_examples(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 3, 31),), (dt.datetime(2011, 4, 1),),
                                (dt.datetime(2011, 6, 1),)], "d timestamp_ntz")
    got = [tuple(r) for r in df.select(fiscal_year("d", 4), fiscal_year("d", 6)).collect()]
    assert got == [(2010, 2010), (2011, 2010), (2011, 2011)]


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r[0]: r for r in jobs.approx_time_to_hire_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    vals = con.execute("""
        WITH s AS (SELECT DISTINCT * FROM submission)
        SELECT p.company_id, date_sub('day', p.creation_date, h.hire_date)
        FROM hire h JOIN s USING (submission_id) JOIN job_posting p ON p.job_posting_id = s.job_posting_id
        WHERE h.hire_date IS NOT NULL""").fetchall()
    by = {}
    for k, v in vals:
        by.setdefault(k, []).append(v)
    assert set(got) == set(by)
    for k, xs in by.items():
        xs.sort()
        n = len(xs)
        assert got[k]["hires"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[k][col]]
            assert ranks, (k, col)
            assert min(abs(r - want_rank) for r in ranks) <= max(0.01 * n, 0), (k, q, xs, got[k])


def test_payment_table_law(spark, sf001):
    table = jobs.hire_payment_table(spark, sf001)
    timeliness = jobs.payment_timeliness(spark, sf001)
    assert table.count() == timeliness.count()
    assert table.where(F.col("revmod_flag").isNull()).count() == 0


def test_hire_report_rows_are_paid_accepted_placed(spark, sf001):
    """Every hire report row is a payment-timeliness row of a hire with an
    accepted reply and a placement transaction, and the nets match."""
    as_of = dt.date(2013, 2, 15)
    report = jobs.hire_report(spark, sf001, as_of=as_of)
    con = duck(sf001)
    placed_accepted = {r[0] for r in con.execute("""
        SELECT DISTINCT h.hire_id FROM hire h
        JOIN hire_message hm ON hm.submission_id = h.submission_id
        JOIN message r ON r.parent_message_id = hm.message_id AND r.hire_response_type_code = 'A'
        JOIN ledger_entry l ON l.submission_id = h.submission_id
         AND l.transaction_type_id IN (6, 24, 25, 26, 27, 29, 36, 40)""").fetchall()}
    ids = {r.hire_id for r in report.select("hire_id").distinct().collect()}
    paid = {r.hire_id for r in jobs.payment_timeliness(spark, sf001).select("hire_id").collect()}
    assert ids and ids <= placed_accepted and ids <= paid
    assert ids == placed_accepted & paid
    nets = {r.hire_id: r for r in jobs.hire_ledger_nets(spark, sf001, as_of=as_of).collect()}
    for r in report.select("hire_id", "platform_net", "employer_net_usd").collect():
        assert r.platform_net == nets[r.hire_id].platform_net
        assert r.employer_net_usd == nets[r.hire_id].employer_net_usd


def test_enriched_report_keeps_rows(spark, sf001):
    as_of = dt.date(2012, 4, 1)
    base = jobs.hire_report(spark, sf001, as_of=as_of)
    wide = jobs.hire_report_enriched(spark, sf001, as_of=as_of)
    assert wide.count() == base.count()
    assert wide.where(F.col("company_label").isNull() & F.col("company_name").isNotNull()).count() == 0


@pytest.mark.parametrize("as_of", RUN_DATES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hire_report_matches_reference_sql(spark, as_of, folder):
    root = _root(folder)
    assert_holds(jobs.hire_report(spark, root, as_of=as_of), duck(root), load("hire_report"), as_of)


def test_report_fields_of_listed_employers_and_experience(spark, sf001):
    as_of = dt.date(2012, 4, 1)
    report = jobs.hire_report(spark, sf001, as_of=as_of)
    final = report.where("award_status = 'F'").select("posting_company_id").first()[0]
    wide = jobs.hire_report_enriched(spark, sf001, as_of, notify=(final,)).collect()
    assert {(r.posting_company_id == final and r.award_status == "F") for r in wide if r.client_notification} == {True}
    bands = {r.years_experience: r.experience_order for r in wide}
    assert (bands["Less than 1 year"], bands["2+ to 5 years"], bands.get("15+ years")) == (1, 3, None)
    assert all(r.filter_hire_date == (r.hire_date and r.hire_date.date()) and r.filter_company == r.company_name for r in wide)
    subs = {r.submission_id: r for r in spark.read.parquet(f"{sf001}/submission.parquet").collect()}
    assert all((r.candidate_id, r.candidate_name) == (subs[r.submission_id].candidate_id, subs[r.submission_id].name) for r in wide)
    assert any(r.purchase_order_answer for r in wide) and all(r.agency_name for r in wide)


def test_hire_report_has_fee_worksite_and_shown_rate(spark, sf001):
    as_of = dt.date(2012, 4, 1)
    rows = jobs.hire_report(spark, sf001, as_of=as_of).collect()
    fees = {r.submission_id: r.employer_fee for r in jobs.hire_fee_reconciliation(spark, sf001).collect()}
    assert len(set(rows)) == len(rows) and all(r.employer_fee == fees[r.submission_id] for r in rows)
    usd = [r for r in rows if r.reported_rate == 1 and r.hire_date and r.hire_date.date() < as_of]
    assert usd and any(r.reported_date == r.hire_date for r in usd)
    assert any(r.worksite_country for r in rows)

"""Fee rules on made-up rows, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import table
from hirelens.plans import awards


def test_placement_labels_at_the_borders_of_each_programme(spark):
    cases = [
        # type, days since activation, activation, submission, contract started before, label
        (6, 14, "2008-01-31 23:59:59", "2008-02-14", False, "100% Quick Draw"),
        (6, 15, "2008-01-30", "2008-02-14", False, "Standard Terms"),
        (6, 3, "2007-01-28", "2007-01-31", False, "Standard Terms"),  # before the programme
        (6, 0, "2008-02-01 00:00:00", "2008-02-01", False, "Standard Terms"),  # between the two
        (6, 0, "2008-02-01 00:00:01", "2008-02-01", False, "97% Quick Draw"),
        (6, 0, "2010-07-24 00:00:00", "2010-07-24", False, "Standard Terms"),
        (6, 14, "2012-01-01", "2012-01-15", True, "Standard Terms"),
        (6, 15, "2012-01-01", "2012-01-16", True, "Special Contract"),
        (6, None, None, "2012-01-16", True, "Standard Terms"),
        (24, 900, "2012-01-01", "2014-06-19", True, "97% Quick Draw"),
        (36, 1, "2008-01-01", "2008-01-02", False, "Retained"),
        (40, None, None, "2012-01-16", False, "Split"),
        (None, 1, "2008-01-01", "2008-01-02", True, "Not Processed Yet"),
    ]
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)],
                                 "i int, type int, days int, active string, sent string, contract boolean, want string")
    time = lambda c: F.col(c).cast("timestamp_ntz")
    label = awards.placement_label(F.col("type"), F.col("days"), time("active"), time("sent"), F.col("contract"))
    assert [tuple(r) for r in rows.where(~label.eqNullSafe(F.col("want"))).select("*", label).collect()] == []


def test_overrides_count_only_for_contracts_from_before_the_submission(spark):
    rows = spark.createDataFrame(
        [(1, None, None, None, "2013-05-02", "N", "0.2000"), (2, None, None, None, "2013-05-02", "Y", "0.2500"),
         (3, 7, "0.1000", "2013-05-01", "2013-05-02", "Y", "0.1000"),
         (4, 7, "0.1000", "2013-05-02", "2013-05-02", "Y", "0.2500"),  # begins at that very moment
         (5, 7, None, "2013-05-01", "2013-05-02", None, "0.2000"),
         (6, 7, "0.0000", "2013-05-01", "2013-05-02", "y", "0.0000")],
        "hire_message_id long, contract_id long, contract_override string, contract_start string,"
        " sub_created string, retained_flag string, want string")
    matched = rows.withColumns({"contract_override": F.col("contract_override").cast("decimal(5,4)"),
                                "contract_start": F.col("contract_start").cast("timestamp_ntz"),
                                "sub_created": F.col("sub_created").cast("timestamp_ntz")})
    found = awards.commission_rate(matched, Decimal("0.2"), Decimal("0.25"))
    want = {r.hire_message_id: Decimal(r.want) for r in rows.collect()}
    assert {r.hire_message_id: r.commission for r in found.collect()} == want


def test_retainers_come_from_the_side_that_bears_them(spark):
    line = lambda entry, posting, company, lookup, amount, kind=35: {
        "entry_id": entry, "job_posting_id": posting, "account_company_id": company, "chart_lookup_id": lookup,
        "amount": Decimal(amount), "transaction_type_id": kind}
    ledger = table(
        spark, "ledger_entry",
        line(1, 10, 100, 1100, "500.00"), line(1, 10, 100, 1100, "500.00"),  # a copy
        line(2, 10, 100, 4200, "70.00"), line(3, 10, 100, 3300, "8.00"), line(4, 10, 900, 1100, "1000.00"),
        line(5, 10, 100, 1100, "9999.00", kind=6),
        line(6, 20, 900, 4200, "40.00"), line(7, 20, 900, 2200, "2.50"), line(8, 20, 200, 1100, "600.00"))
    company = table(spark, "company", {"company_id": 100, "retained_gross_up_flag": None},
                    {"company_id": 200, "retained_gross_up_flag": "Y"})
    rows = spark.createDataFrame(
        [(1, 10, 100, 900, "Y"), (2, 20, 200, 900, "Y"), (3, 10, 100, 900, "N"), (4, 10, 100, 900, None),
         (5, 30, 100, 900, "Y"), (6, 20, 200, None, "Y")],
        "hire_message_id long, job_posting_id long, posting_company_id long, recruiter_company_id long,"
        " retained_flag string")
    found = {r[0]: (r[1], r[2]) for r in awards.retainer_paid(rows, company, ledger).collect()}
    assert found == {1: (Decimal("508.00"), Decimal("500.00")), 2: (Decimal("42.50"), Decimal("42.50")),
                     3: (0, 0), 4: (0, 0), 5: (None, None), 6: (None, None)}


def test_fees_are_flat_or_a_share_of_the_salary(spark):
    rows = spark.createDataFrame(
        [(1, "Y", "5000.00", "90000.00", "20.00", "1.10"), (2, "N", "5000.00", "90000.00", "12.50", "0.5"),
         (3, None, "5000.00", "100.01", "20.5", "1"), (4, "N", None, None, "20", "1"),
         (5, "N", None, "90000", None, "1"), (6, "Y", "0.05", None, None, "0.1"), (7, "Y", "10", None, None, None)],
        "hire_message_id long, flat_fee_flag string, bounty string, salary string, salary_percent_award string,"
        " usd_rate string")
    kinds = {"bounty": "decimal(12,2)", "salary": "decimal(12,2)", "salary_percent_award": "decimal(5,2)",
             "usd_rate": "decimal(12,6)"}
    fx = rows.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()})
    number = lambda x: None if x is None else Decimal(x)
    want = {1: ("Fixed", "Fixed", "5000", "5500"), 2: ("Percentage", "12.50", "11250", "5625"),
            3: ("Percentage", "20.50", "20.50205", "20.50"), 4: ("Percentage", "20.00", None, None),
            5: ("Percentage", None, None, None), 6: ("Fixed", "Fixed", "0.05", "0.01"),
            7: ("Fixed", "Fixed", "10", None)}
    assert {r[0]: tuple(r[1:]) for r in awards.award_fee(fx).collect()} == {
        i: (kind, shown, number(fee), number(usd)) for i, (kind, shown, fee, usd) in want.items()}


def test_rates_follow_the_start_date_and_the_posting(spark):
    time = lambda text: text and dt.datetime.fromisoformat(text)
    rate = lambda day, value, source="EUR": {"source_currency_code": source, "target_currency_code": "USD",
                                             "effective_date": time(day), "value": Decimal(value)}
    rates = table(spark, "conversion_rate", rate("2013-01-01", "1.25"), rate("2013-03-01", "1.335"),
                  rate("2013-03-01", "1.30"), rate("2013-06-01", "1.5"))
    posted, created, asked = "2013-01-10", "2013-01-05", "2013-03-20"
    cases = [
        # request currency, posting currency, start date; then probe time, rate, salary, shown date and rate
        ("EUR", "EUR", "2013-07-02", posted, "1.25", "125.01", "2013-01-01", "1.25"),  # starts after the run date
        ("EUR", "EUR", "2013-07-01", "2013-07-01", "1.5", "150.02", "2013-06-01", "1.50"),
        (" eur", "EUR", None, "2013-03-01", "1.335", "133.51", "2013-03-01", "1.34"),  # larger of two rates
        ("USD", "EUR", "2013-02-01", "2013-03-01", "1", "100.01", posted, "1.00"),
        ("EUR", "USD", "2013-07-02", posted, "1.25", "125.01", created, "1.00"),
        ("EUR", "USD", "2013-04-01", "2013-04-01", "1.335", "133.51", "2013-04-01", "1.00"),
        ("usd", "EUR", None, "2013-03-01", None, None, None, None),
        (None, None, None, "2013-03-01", None, None, None, None),
    ]
    requests = spark.createDataFrame(
        [(i, c[0], c[1], time(c[2]), time(asked), time(posted), time(created), Decimal("100.01"))
         for i, c in enumerate(cases)],
        "hire_message_id long, currency_code string, posting_currency string, hire_date timestamp_ntz,"
        " request_date timestamp_ntz, posted_at timestamp_ntz, posting_created timestamp_ntz, salary decimal(12,2)")
    fx = awards.award_fx(requests, rates, "2013-07-01")
    number = lambda x: None if x is None else Decimal(x)
    applied = {r[0]: tuple(r[1:]) for r in awards.hire_fx_conversion(fx).collect()}
    shown = {r[0]: tuple(r[1:]) for r in awards.fx_reported_rate(fx, "2013-07-01").collect()}
    for i, (*_, probe, usd, salary, date, reported) in enumerate(cases):
        assert applied[i] == (time(probe), number(usd), number(salary)), i
        assert shown[i] == (time(date), number(reported)), i

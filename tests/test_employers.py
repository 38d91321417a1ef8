"""Employer, posting and intake reports against reference SQL, plus checks of
the schema gate on raw tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_holds, assert_same, duck
from hirelens import jobs
from hirelens.plans import intake
from hirelens.plans.sql import load
from hirelens.sources.catalog import SchemaMismatch, conform
from hirelens.sources.schemas import SCHEMAS

PLAIN = ["employer_posting_span", "posting_usd_report", "raw_intake_validation"]
RUN_DATES = [dt.date(2013, 2, 15), dt.date(2012, 4, 1), dt.date(2011, 7, 20)]


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("name", PLAIN)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    root = _root(folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), load(name))


@pytest.mark.parametrize("as_of", RUN_DATES)
def test_quarter_counts(spark, sf001, as_of):
    df = jobs.posting_quarter_counts(spark, sf001, as_of=as_of)
    assert_same(df, duck(sf001), load("posting_quarter_counts"), as_of)
    bad = df.where(F.col("year_posts") != F.col("q1_posts") + F.col("q2_posts")
                   + F.col("q3_posts") + F.col("q4_posts"))
    assert bad.count() == 0


def test_missing_column_is_rejected(spark):
    df = spark.createDataFrame([(1, "E")], "company_id long, company_type_code string")
    with pytest.raises(SchemaMismatch, match="missing column"):
        conform(df, SCHEMAS["company"], "company")


def test_unreadable_type_is_rejected(spark):
    fields = ", ".join(f"{f.name} string" if f.name == "creation_date" else
                       f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["hire"].fields)
    df = spark.createDataFrame([], fields)
    with pytest.raises(SchemaMismatch, match="creation_date"):
        conform(df, SCHEMAS["hire"], "hire")


def test_intake_profile_counts_repeats_and_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "P"), (1, "P"), (1, "R"), (2, "P"), (None, "U"), (None, "U")],
        "hire_id long, payment_status string")
    row = intake.table_profile(df, "payment").first()
    assert (row.rows_read, row.distinct_rows, row.null_first_column, row.conflicting_keys) == \
        (6, 4, 2, 1)


def test_engagement_metrics_have_no_nulls_in_percentages(spark, sf001):
    df = jobs.user_engagement_metrics(spark, sf001, as_of=dt.date(2013, 1, 1))
    assert df.where(F.col("competition_pct").isNull() | F.col("intake_pct").isNull()).count() == 0
    assert df.where("competition_pct > 100 OR intake_pct > 100 OR intake_pct < 0").count() == 0


def test_employer_user_report_keeps_every_employer_user(spark, sf001):
    as_of = dt.date(2013, 2, 15)
    report = jobs.employer_user_report(spark, sf001, as_of=as_of)
    users = jobs.employer_user_profile(spark, sf001, as_of=as_of)
    assert report.count() == users.count()
    kpis = {r.hiring_manager_person_id: r.postings
            for r in jobs.user_posting_kpis(spark, sf001, as_of=as_of).collect()}
    for r in report.select("employer_user_id", "postings").collect():
        assert r.postings == kpis.get(r.employer_user_id)


def test_employer_user_report_matches_reference_sql(spark, sf001):
    as_of = dt.date(2013, 2, 15)
    assert_holds(jobs.employer_user_report(spark, sf001, as_of=as_of), duck(sf001),
                load("employer_user_report"), as_of)

"""Company and user profiles against reference SQL, and the master-user rule
with and without relationships."""

from __future__ import annotations

# People, companies, addresses, codes and amounts in the rows built below are made up for the tests.

import datetime as dt
import os

import pytest

from conftest import assert_holds, duck
from hirelens import jobs
from hirelens.plans import profiles
from hirelens.plans.sql import load
from hirelens.sources.schemas import SCHEMAS


@pytest.mark.parametrize("name", ["master_employer", "employer_company_profile"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_holds(getattr(jobs, name)(spark, root), duck(root), load(name))


@pytest.mark.parametrize("name", ["recruiter_profile", "employer_user_profile"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dated_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    as_of = dt.date(2013, 2, 15)
    assert_holds(getattr(jobs, name)(spark, root, as_of=as_of), duck(root), load(name), as_of)


def _person(pid, company, status, code):
    return (pid, company, "A", "B", None, status, None, None, None, code, None, None, "N", "N",
            dt.datetime(2010, 1, 1), None)


def test_master_relationship_rules(spark):
    company = spark.createDataFrame([(1, "E", "One"), (2, "E", "Two")],
                                    "company_id long, company_type_code string, name string")
    person = spark.createDataFrame([
        _person(10, 1, "I", "c10"), _person(11, 1, "A", "c11"), _person(12, 1, "A", "c12"),
        _person(20, 2, "A", "c20"), _person(21, 2, "A", "c21")], SCHEMAS["person"])
    rel = spark.createDataFrame([
        (1, 12, 1, "CM", "A", dt.datetime(2011, 1, 1)),
        (2, 21, 2, "CM", "A", dt.datetime(2012, 1, 1)),
        (3, 10, 1, "CM", "A", dt.datetime(2013, 1, 1))],      # inactive person: ignored
        "relationship_id long, source_party_id long, target_party_id long, "
        "relationship_type_code string, record_status_code string, creation_date timestamp_ntz")
    plain = {r[0]: (r[1], r[2]) for r in profiles.master_employer(company, person).collect()}
    assert plain == {1: (11, "c10"), 2: (20, "c20")}
    each = {r[0]: (r[1], r[2]) for r in profiles.master_employer(company, person, rel).collect()}
    assert each == {1: (12, "c12"), 2: (21, "c21")}

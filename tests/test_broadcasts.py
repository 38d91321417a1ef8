"""Reports that join many tables shuffle those that grow, so that the driver never holds them."""

from __future__ import annotations

import re

import pytest

from conftest import table
from hirelens import jobs
from hirelens.sources.schemas import ALL_SCHEMAS


def broadcast_scans(df) -> list[str]:
    """The columns of each table that a join broadcasts as it is or summed up, joined to nothing before."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    sides = [part.split("FileScan parquet ", 1) for part in plan.split("BroadcastExchange")[1:]]
    return [re.match(r"\[.*?\]", side[1])[0] for side in sides if len(side) == 2 and "Join" not in side[0]]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in ALL_SCHEMAS:
        table(spark, name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["hire_geography", "hire_report_enriched", "hire_report_fields"])
def test_growing_tables_are_not_broadcast(spark, root, name):
    scans = broadcast_scans(getattr(jobs, name)(spark, root))
    assert all("effective_date" in columns for columns in scans), scans


@pytest.mark.parametrize("name", ["hire_report", "hire_report_enriched", "hire_report_fields"])
def test_only_rates_are_broadcast_however_small_a_part_seems(spark, root, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(2**63 - 1))
    plan = getattr(jobs, name)(session, root)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) == {"_asof_key"}

"""Hot keys: one posting holding a third of all submissions. Results stay
exact, and per-posting aggregation combines map-side before its shuffle."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import assert_same, duck
from hirelens import jobs
from hirelens.plans.sql import load
from hirelens.sources.schemas import ALL_SCHEMAS


@pytest.fixture(scope="module")
def hot_root(sf001):
    """The sf0.01 tables, with every third submission moved to one posting."""
    root = tempfile.mkdtemp(prefix="hot-posting-")
    for name in ALL_SCHEMAS:
        src = os.path.join(sf001, f"{name}.parquet")
        if name != "submission":
            os.symlink(src, os.path.join(root, f"{name}.parquet"))
    subs = pq.read_table(os.path.join(sf001, "submission.parquet"))
    ids = subs.column("submission_id").to_numpy()
    hot = pa.array(ids % 3 == 0)
    hot_posting = subs.column("job_posting_id")[0]
    moved = pc.if_else(hot, hot_posting, subs.column("job_posting_id"))
    subs = subs.set_column(subs.schema.get_field_index("job_posting_id"), "job_posting_id", moved)
    pq.write_table(subs, os.path.join(root, "submission.parquet"))
    return root


@pytest.mark.parametrize("name", ["posting_submission_summary", "employer_funnel_rollup",
                                  "interview_funnel"])
def test_hot_posting_results_are_exact(spark, hot_root, name):
    assert_same(getattr(jobs, name)(spark, hot_root), duck(hot_root), load(name))


def test_per_posting_aggregation_is_two_phase(spark, sf001):
    plan = jobs.posting_submission_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    final = plan.index("Exchange hashpartitioning(job_posting_id")
    assert "partial_" in plan[final:], "the per-posting aggregate must combine before its shuffle"


@pytest.mark.parametrize("folder", ["hot", "sf0.1"])
def test_distinct_candidates_within_tolerance(spark, hot_root, folder):
    root = hot_root if folder == "hot" else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = {r[0]: r[1] for r in jobs.approx_distinct_candidates(spark, root).collect()}
    exact = dict(duck(root).execute(
        "SELECT p.company_id, count(DISTINCT s.candidate_id) FROM submission s "
        "JOIN job_posting p USING (job_posting_id) GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    big = 0
    for k, n in exact.items():
        tol = 0.03 * n if n >= 1000 else 30
        assert abs(got[k] - n) <= tol, (k, got[k], n)
        big += n >= 1000
    assert folder == "hot" or big > 0

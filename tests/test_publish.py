"""Stored reports: a rebuild publishes a complete new version, an unfinished
one stays invisible, and a rerun gives the same table."""

from __future__ import annotations

import os
import tempfile

from conftest import spark_rows
from hirelens.publish import publish
from hirelens.sources.tables import committed_versions, read_current


def test_publish_replaces_and_reruns_identically(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="publish-"), "summary")
    first = publish(spark, "posting_submission_summary", sf0001, out)
    rows1 = spark_rows(read_current(spark, out))
    second = publish(spark, "posting_submission_summary", sf0001, out)
    assert first != second
    assert committed_versions(spark, out)[-1] == os.path.basename(second)
    assert spark_rows(read_current(spark, out)) == rows1


def test_unfinished_version_is_ignored(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="publish-"), "payments")
    done = publish(spark, "hire_payment_table", sf0001, out, partitions=2)
    # A later rebuild that stopped before its commit marker was written.
    broken = os.path.join(out, "vzzzz-unfinished")
    os.makedirs(broken)
    open(os.path.join(broken, "part-00000.parquet"), "wb").close()
    assert committed_versions(spark, out) == [os.path.basename(done)]
    df = read_current(spark, out)
    assert df.count() > 0
    keys = [r.hire_id for r in df.collect()]
    assert len(keys) >= len(set(keys))

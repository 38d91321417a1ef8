"""Streaming reports: after the whole stream, the result equals the batch
report; a stop and restart neither loses nor double counts rows, even when a
later file repeats rows already seen."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import assert_same, duck, spark_rows, table
from hirelens import jobs
from hirelens.plans import funnel
from hirelens.plans.codes import PHONE_STATUSES
from hirelens.plans.sql import load
from hirelens.sources.catalog import SchemaMismatch, read_table, table_path
from hirelens.sources.tables import change_table, committed_versions, current_folders, read_current
from hirelens.streaming import incremental


def _split(src: str, folder: str, parts: int, overlap: int) -> list[str]:
    """Write the rows of ``src`` into ``parts`` files in storage order; each
    later file also repeats the last ``overlap`` rows of the one before."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        lo = max(0, bounds[i] - (overlap if i else 0))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, bounds[i + 1] - lo), path)
        paths.append(path)
    return paths


def test_funnel_stream_restart_matches_batch(spark, sf001):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    incoming = tempfile.mkdtemp(prefix="stream-in-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    files = _split(table_path(sf001, "submission_status_history"), staging, 3, overlap=50)
    out, ckpt = os.path.join(state, "table"), os.path.join(state, "checkpoint")
    for f in files:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
        history = incremental.read_stream(spark, incoming, "submission_status_history")
        incremental.start(incremental.interview_count_updates(history), out, ckpt,
                          ["submission_id"]).awaitTermination()
    subs = read_table(spark, sf001, "submission")
    got = incremental.interview_funnel_report(read_current(spark, out), subs)
    want = funnel.interview_funnel(subs, read_table(spark, sf001, "submission_status_history"))
    assert spark_rows(got.select(want.columns)) == spark_rows(want)


def test_history_that_comes_before_its_submission_counts_later(spark, sf001, tmp_path):
    every = pq.read_table(table_path(sf001, "submission"))
    history = str(tmp_path / "history")
    os.mkdir(history)
    _split(table_path(sf001, "submission_status_history"), history, 1, overlap=0)
    out = str(tmp_path / "funnel")
    for rows in (every.num_rows // 2, every.num_rows):
        pq.write_table(every.slice(0, rows), tmp_path / "submission.parquet")
        incremental.run_stream(spark, "funnel", history, out, str(tmp_path / "state"),
                               submission_root=str(tmp_path), once=True).awaitTermination()
        want = funnel.interview_funnel(read_table(spark, str(tmp_path), "submission"),
                                       read_table(spark, sf001, "submission_status_history"))
        assert spark_rows(read_current(spark, out).select(want.columns)) == spark_rows(want)


def test_a_batch_writes_only_the_postings_that_it_touches(spark, tmp_path):
    """Made-up history: ten postings with one interview each, then one more for posting 3."""
    day = dt.datetime(2013, 5, 1)
    table(spark, "submission", *[
        {"submission_id": i, "job_posting_id": i, "creation_date": day, "status": "Submitted"}
        for i in range(10)]).write.parquet(str(tmp_path / "submission.parquet"))
    history, out = str(tmp_path / "history"), str(tmp_path / "funnel")
    status = PHONE_STATUSES[0]
    written = []
    for batch in ([(i, i) for i in range(10)], [(10, 3), (2, 2)]):  # the second repeats row 2
        table(spark, "submission_status_history", *[
            {"submission_status_history_id": i, "submission_id": s, "status": status, "creation_date": day}
            for i, s in batch]).coalesce(1).write.mode("append").parquet(history)
        incremental.start(
            incremental.interview_count_updates(incremental.read_stream(spark, history, "submission_status_history")),
            f"{out}/by_submission", str(tmp_path / "state"), ["submission_id"],
            then=lambda: incremental.publish_funnel(spark, f"{out}/by_submission", out, str(tmp_path)),
        ).awaitTermination()
        rebuilt, changes = current_folders(spark, out)
        written.append([r.job_posting_id for folder in changes for r in spark.read.parquet(folder).collect()])
    assert written == [[], [3]]
    assert {r.job_posting_id: r.phone_interviews for r in read_current(spark, out).collect()} == {
        i: 2 if i == 3 else 1 for i in range(10)}


def test_changes_replace_rows_by_key_and_are_merged_in_time(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int, part string, v int"
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    current = lambda: sorted(map(tuple, read_current(spark, path).collect()), key=str)
    change_table(rows((1, "a", 1), (2, "a", 2), (None, "a", 3), (4, "a", 4)), path, ["k", "part"])
    change_table(rows((2, "a", None), (None, "a", 30)), path, ["k", "part"])
    os.mkdir(f"{path}/c999999999999-stopped")  # a change that stopped before its marker
    assert current() == [(1, "a", 1), (2, "a", None), (4, "a", 4), (None, "a", 30)]
    assert len(committed_versions(spark, path)) == 1
    change_table(rows((2, "a", 5), (2, "b", 6)), path, ["k", "part"])
    assert len(committed_versions(spark, path)) == 2 and current_folders(spark, path)[1] == []
    assert current() == [(1, "a", 1), (2, "a", 5), (2, "b", 6), (4, "a", 4), (None, "a", 30)]


def test_a_part_file_without_a_declared_column_is_refused(spark, sf001, tmp_path):
    folder = tmp_path / "hire.parquet"
    folder.mkdir()
    _split(table_path(sf001, "hire"), str(folder), 2, overlap=0)
    assert read_table(spark, str(tmp_path), "hire").count() == pq.read_table(folder).num_rows
    part = pq.read_table(folder / "part-001.parquet")
    pq.write_table(part.drop_columns(["hire_date"]), folder / "part-001.parquet")
    for read in (lambda: read_table(spark, str(tmp_path), "hire"),
                 lambda: incremental.read_stream(spark, str(folder), "hire")):
        with pytest.raises(SchemaMismatch, match="hire_date"):
            read()


def test_ledger_stream_restart_matches_sql(spark, sf001):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    incoming = tempfile.mkdtemp(prefix="stream-in-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    files = _split(table_path(sf001, "ledger_entry"), staging, 2, overlap=30)
    out, ckpt = os.path.join(state, "table"), os.path.join(state, "checkpoint")
    key = ["account_company_id", "account_chart_type_id"]
    for f in files:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
        lines = incremental.read_stream(spark, incoming, "ledger_entry")
        incremental.start(incremental.ledger_balance_updates(lines), out, ckpt, key).awaitTermination()
    assert_same(read_current(spark, out), duck(sf001), load("ledger_net_stream"))


def test_stream_jobs_over_a_table_folder(spark, sf001):
    assert_same(jobs.funnel_stream(spark, sf001), duck(sf001), load("interview_funnel"))
    assert_same(jobs.ledger_net_stream(spark, sf001), duck(sf001), load("ledger_net_stream"))

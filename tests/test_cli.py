"""The command line: list the reports, show one, publish a stored one and run
a stream once."""

from __future__ import annotations

import os
import tempfile

from hirelens.__main__ import main, report_names
from hirelens.sources.tables import committed_versions, read_current


def test_list_and_show(spark, sf0001, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "* posting_submission_summary" in listed and "award_fee" in listed
    assert "posting_submission_summary" in report_names()
    assert main(["show", "award_fee", "--tables", sf0001, "--as-of", "2013-07-01", "--rows", "2"]) == 0
    assert "fee_usd" in capsys.readouterr().out


def test_publish_and_stream_once(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["publish", "raw_intake_validation", "--tables", sf0001,
                 "--out", os.path.join(out, "intake")]) == 0
    assert len(committed_versions(spark, os.path.join(out, "intake"))) == 1
    assert read_current(spark, os.path.join(out, "intake")).count() == 12
    assert main(["stream", "ledger", "--source", os.path.join(sf0001, "ledger_entry.parquet"),
                 "--out", os.path.join(out, "balances"), "--checkpoint", os.path.join(out, "ckpt"),
                 "--once"]) == 0
    assert read_current(spark, os.path.join(out, "balances")).count() > 0

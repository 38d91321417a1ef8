"""Incremental reports on Structured Streaming.

Both reports read an append-only table as a file stream and keep a stored
result table up to date:

* **interview funnel** per posting, from status history rows, late rows
  included (a change counts whatever its time, because nothing is dropped by
  a watermark). The stream counts per submission; the submissions' postings are
  looked up when the report is written, so history may arrive before its
  submission does;
* **ledger balances** per account company and chart type, from journal lines.

Exactly-once comes from the checkpoint: source offsets and aggregation state
are committed per micro-batch, so a stopped query restarts where it left
off. Repeated rows are dropped by a stateful deduplication on their row key,
so a line delivered twice, in one batch or across restarts, counts once.
The deduplication state has no watermark on purpose: a late row may arrive
at any time. Its size is one key per distinct row and it is spread over the
shuffle partitions; on a cluster use the RocksDB state store provider.

Each micro-batch writes only the keys whose totals it has changed, as a new version of
the result table (see :mod:`hirelens.sources.tables`). A reader never sees a half-written
result, and a replayed batch writes the same rows again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens import __version__
from hirelens.plans.codes import IN_PERSON_STATUSES, PHONE_STATUSES
from hirelens.plans.funnel import distinct_submissions
from hirelens.session import checkpoint_root
from hirelens.sources.catalog import check_files, read_table, table_path
from hirelens.sources.schemas import SCHEMAS
from hirelens.sources.tables import change_table, current_folders, is_file, read_current, replace_table


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet rows with the table's declared schema.

    ``path`` is a folder that receives new files, or one file (then its folder
    is watched for that file name only). The files that are there already must have
    all declared columns.
    """
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    folder = path.rstrip("/").rsplit("/", 1)[0] if is_file(spark, path) else path
    check_files(spark, folder, files, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def interview_count_updates(history: DataFrame) -> DataFrame:
    """Streaming counts of phone and in-person interview rows per submission.

    Repeated history rows count once.
    """
    interviews = (history.select("submission_status_history_id", "submission_id", "status")
                  .where(F.col("status").isin([*PHONE_STATUSES, *IN_PERSON_STATUSES]))
                  .dropDuplicates(["submission_status_history_id"]))
    count = lambda statuses: F.sum(F.col("status").isin(list(statuses)).cast("long"))
    return interviews.groupBy("submission_id").agg(
        count(PHONE_STATUSES).alias("phone"), count(IN_PERSON_STATUSES).alias("in_person"))


def interview_funnel_report(counts: DataFrame, submission: DataFrame) -> DataFrame:
    """The interview funnel per posting, from the counts per submission.

    Counts of a submission that is not in ``submission`` yet are left out until it is.
    """
    subs = distinct_submissions(submission).select("submission_id", "job_posting_id", "creation_date")
    return counts.join(subs, "submission_id").groupBy("job_posting_id").agg(
        F.count(F.lit(1)).alias("total_interviews"),
        F.sum("phone").alias("phone_interviews"),
        F.sum("in_person").alias("in_person_interviews"),
        F.min("creation_date").alias("earliest_interview_date"))


def publish_funnel(spark: SparkSession, counts: str, out: str, submission_root: str,
                   rebuild: bool = False) -> None:
    """Bring the stored funnel in line with the stored counts and the submissions as they are now.

    Only postings whose row is new or different are written, unless ``rebuild`` is set. A posting
    that loses all its submissions goes with the next rebuild.
    """
    key = ["job_posting_id"]
    report = interview_funnel_report(read_current(spark, counts),
                                     read_table(spark, submission_root, "submission"))
    if rebuild or current_folders(spark, out)[0] is None:
        replace_table(report, out, key=key, sort=key)
    else:
        change_table(report.subtract(read_current(spark, out)), out, key)


def ledger_balance_updates(lines: DataFrame) -> DataFrame:
    """Streaming signed balance per account company and chart type: debits
    plus, everything else minus; NULL amounts skipped."""
    signed = F.when(F.col("account_type_code").eqNullSafe("D"), F.col("amount")).otherwise(
        -F.col("amount"))
    return (lines.select("entry_id", "account_company_id", "account_chart_type_id",
                         "account_type_code", "amount")
            .dropDuplicates(["entry_id"])
            .groupBy("account_company_id", "account_chart_type_id")
            .agg(F.sum(signed).alias("balance"), F.count(F.lit(1)).alias("line_count")))


def _publisher(out: str, key: list[str], then: Callable[[], None] | None):
    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            change_table(batch, out, key)
        else:  # a stream without a past doesn't build on what another one has left
            replace_table(batch, out, key=key, sort=key)
        if then:
            then()
    return publish


def start(updates: DataFrame, out: str, checkpoint: str, key: list[str],
          once: bool = True, processing_time: str | None = None,
          then: Callable[[], None] | None = None) -> StreamingQuery:
    """Start a query that keeps the stored result at ``out`` current, and calls
    ``then`` after each update."""
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publisher(out, key, then)))
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def state_folder(spark: SparkSession, report: str, source: str, schema: str = "") -> str:
    """Checkpoint and result folders of a report over one source, under the
    cluster's shared checkpoint folder.

    The folder is keyed by the source, the package version and the result
    schema, so state written by another version of the report is never
    resumed (a streaming checkpoint is only valid for the plan that wrote it).
    """
    key = "|".join([source.rstrip("/"), __version__, schema])
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return "/".join([checkpoint_root(spark).rstrip("/"), "hirelens", report, digest])


def _result(spark: SparkSession, out: str, updates: DataFrame) -> DataFrame:
    if current_folders(spark, out)[0] is None:
        return spark.createDataFrame([], updates.schema)
    return read_current(spark, out)


def funnel_stream(spark: SparkSession, root: str) -> DataFrame:
    """Bring the streaming interview funnel over ``root`` up to date and
    return the stored result."""
    history = read_stream(spark, table_path(root, "submission_status_history"),
                          "submission_status_history")
    updates = interview_count_updates(history)
    base = state_folder(spark, "funnel_stream", root, updates.schema.simpleString())
    out = base + "/table"
    start(updates, out, base + "/checkpoint", ["submission_id"]).awaitTermination()
    return interview_funnel_report(_result(spark, out, updates), read_table(spark, root, "submission"))


def ledger_net_stream(spark: SparkSession, root: str) -> DataFrame:
    """Bring the streaming ledger balances over ``root`` up to date and return
    the stored result."""
    lines = read_stream(spark, table_path(root, "ledger_entry"), "ledger_entry")
    key = ["account_company_id", "account_chart_type_id"]
    updates = ledger_balance_updates(lines)
    base = state_folder(spark, "ledger_net_stream", root, updates.schema.simpleString())
    out = base + "/table"
    start(updates, out, base + "/checkpoint", key).awaitTermination()
    return _result(spark, out, updates)


def run_stream(spark: SparkSession, report: str, source: str, out: str, checkpoint: str,
               submission_root: str | None = None, once: bool = False,
               processing_time: str = "1 minute") -> StreamingQuery:
    """Start a long-running incremental report.

    ``report`` is ``funnel`` (status history rows arriving under ``source``;
    submissions read anew from ``submission_root`` for every update) or ``ledger`` (journal lines
    arriving under ``source``). The result table at ``out`` gets the changed rows of every
    micro-batch; ``checkpoint`` must be a shared folder.
    """
    if report == "funnel":
        if submission_root is None:
            raise ValueError("the funnel stream needs the folder holding the submission table")
        counts = f"{out.rstrip('/')}/by_submission"
        then = lambda: publish_funnel(spark, counts, out, submission_root)
        if current_folders(spark, counts)[0]:
            # Submissions may have come or changed since the last run, without new history.
            publish_funnel(spark, counts, out, submission_root, rebuild=True)
        updates = interview_count_updates(read_stream(spark, source, "submission_status_history"))
        return start(updates, counts, checkpoint, ["submission_id"], once, processing_time, then)
    if report == "ledger":
        updates = ledger_balance_updates(read_stream(spark, source, "ledger_entry"))
        key = ["account_company_id", "account_chart_type_id"]
        return start(updates, out, checkpoint, key, once, processing_time)
    raise ValueError(f"unknown stream report {report!r}")

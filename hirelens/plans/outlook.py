"""Where open submissions stand: backlogs over time, and the hires to expect from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.rows import drop_copies, partitions_for
from hirelens.plans.agencies import month_of, until_next_month
from hirelens.plans.codes import ACTIVE_STATUSES, HIRED_STATUSES

SID, PID, CID = "submission_id", "job_posting_id", "company_id"
# Current statuses of submissions that ended without a hire.
LOST_STATUSES = ("Rejected by ATS", "Rejected", "Withdrawn", "Closed - No Hire")


def stage_backlog_by_month(history: DataFrame, submission: DataFrame, job_posting: DataFrame) -> DataFrame:
    """Per employer company, month and active status: submissions that stood in it at the month's end.

    Only arrivals and departures are counted, and their running total gives the backlog, so a
    submission costs the same however long it waits.
    """
    partitions = partitions_for(history, submission)
    changes = drop_copies(history.where("status IS NOT NULL").select(
        SID, "submission_status_history_id", "status", "creation_date"), SID, partitions)
    in_order = Window.partitionBy(SID).orderBy("creation_date", "submission_status_history_id")
    stands = changes.select(SID, "status", month_of("creation_date").alias("month"),
                            month_of("creation_date").alias("since"),
                            F.trunc(F.lead("creation_date").over(in_order), "month").alias("until"))
    subs = drop_copies(submission.select(SID, PID), SID, partitions)
    known = stands.join(subs, SID)
    per_posting = known.groupBy(PID, "status", "since", "until").agg(F.count("*").alias("many"), F.max("month").alias("month"))
    per_company = per_posting.join(job_posting.select(PID, CID), PID)
    last = per_company.select(F.max("month")).scalar()
    counted = per_company.where(F.col("status").isin(*ACTIVE_STATUSES) & ~F.col("since").eqNullSafe(F.col("until")))
    keys = [CID, "status"]
    moves = counted.select(*keys, F.explode(F.array(
        F.struct(F.col("since").alias("month"), F.col("many").alias("many")),
        F.struct(F.col("until").alias("month"), (-F.col("many")).alias("many")))).alias("move")).select(*keys, "move.*")
    monthly = moves.where("month IS NOT NULL").groupBy(*keys, "month").agg(F.sum("many").alias("many"))
    so_far = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    backlog = monthly.withColumn("submissions", F.sum("many").over(so_far))
    return until_next_month(backlog, keys, last).where("submissions > 0").select(CID, "month", "status", "submissions")


def expected_hires(submission: DataFrame, history: DataFrame, job_posting: DataFrame) -> DataFrame:
    """Per employer company with open submissions: how many there are, how many of them should end
    in a hire, and how many stand in a status that says nothing yet.

    A status's chance is the share of hires among all ended submissions that ever held it.
    """
    subs = drop_copies(submission.select(SID, PID, "submission_status"), SID)
    current = F.col("submission_status")
    ended = subs.where(current.isin(*HIRED_STATUSES, *LOST_STATUSES)).select(SID, current.isin(*HIRED_STATUSES).alias("hired"))
    held = history.where(F.col("status").isin(*ACTIVE_STATUSES)).select(SID, "status").distinct()
    chances = held.join(ended, SID).groupBy(F.col("status").alias("submission_status")).agg(
        F.avg(F.col("hired").cast("int")).alias("chance"))
    waiting = subs.where(current.isin(*ACTIVE_STATUSES)).groupBy(PID, "submission_status").agg(F.count("*").alias("many"))
    open_postings = job_posting.where("posting_status_code = 'O'").select(PID, CID)
    many = F.col("many")
    return (waiting.join(open_postings, PID).groupBy(CID, "submission_status").agg(F.sum("many").alias("many"))
            .join(F.broadcast(chances), "submission_status", "left")  # one row for each active status
            .groupBy(CID).agg(F.sum("many").alias("open_submissions"),
                              F.coalesce(F.sum(many * F.col("chance")), F.lit(0.0)).alias("expected_hires"),
                              F.coalesce(F.sum(F.when(F.col("chance").isNull(), many)), F.lit(0)).cast("long").alias("unrated")))

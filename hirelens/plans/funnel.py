"""The hiring funnel: per-posting and per-employer counts from submissions and
their status history.

Plan shape. Submissions are deduplicated on ``submission_id`` and history rows
on ``(submission_id, submission_status_history_id)`` after hash-partitioning by
``submission_id``, so the join of the two and the per-submission aggregation
that follows reuse one partitioning instead of shuffling again. Everything per
posting or per company is a plain aggregation with map-side partial
aggregation: one posting can hold a tenth of all submissions, and a window or
a collected group per posting would put all of it into one task.

The furthest stage is found without sorting: for each reportable status the
aggregation keeps the latest time it was reached (a fixed-width ``max``), and
the furthest status is the highest stage whose time is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.scalars import one_of, ratio_2dp
from hirelens.operators.rows import drop_copies, partitions_for
from hirelens.plans.codes import (
    ACTIVE_INTERVIEW_STATUSES, ACTIVE_STATUSES, HIRED_STATUSES, IN_PERSON_STATUSES,
    NOT_OPENED_STATUSES, PHONE_STATUSES, REJECTED_STATUSES, REPORTABLE_STAGES,
    UNOPENED_STATUS,
)

SID = "submission_id"
PID = "job_posting_id"

# Reportable statuses from the furthest stage down, with a column-safe tag each.
_BY_STAGE_DESC = sorted(REPORTABLE_STAGES.items(), key=lambda kv: -kv[1])


def _tag(status: str) -> str:
    return "s%02d" % REPORTABLE_STAGES[status]


def distinct_submissions(submission: DataFrame, partitions: int | None = None) -> DataFrame:
    """Submissions with exact repeats removed, keeping the funnel's columns,
    hash-partitioned by submission.

    Copies are equal in every column, so removing repeated projected rows
    removes the copies; grouping on the row itself (no aggregate buffers)
    stays a hash aggregation. The id is never NULL; stating it here keeps
    every use of this plan identical, so Spark computes its shuffle once.
    """
    rows = submission.select(SID, PID, "submission_status", "creation_date")
    return drop_copies(rows.where(F.col(SID).isNotNull()), SID, partitions)


def distinct_history(history: DataFrame, statuses=None, partitions: int | None = None) -> DataFrame:
    """Status history rows with exact repeats removed, hash-partitioned by submission.

    ``statuses`` keeps only rows whose status is in the list; the filter is
    applied before the shuffle and reaches the Parquet scan.
    """
    h = history.select("submission_status_history_id", SID, "status", "creation_date")
    if statuses is not None:
        h = h.where(F.col("status").isin(list(statuses)))
    return drop_copies(h, SID, partitions)


def history_by_submission(submission: DataFrame, history: DataFrame,
                          furthest: bool = True, current: bool = True,
                          interviews: bool = True, partitions: int | None = None) -> DataFrame:
    """One row per submission that has relevant history.

    Carries its posting, its creation time (``sub_created``), its phone and
    in-person history row counts and, per reportable status, the latest time
    it was reached ever (``ever_sNN``) and while it is the submission's
    current status (``now_sNN``). ``partitions`` is given by callers that join
    the result to :func:`distinct_submissions` dealt out alike."""
    partitions = partitions or partitions_for(submission, history)
    wanted = set()
    if interviews:
        wanted |= set(PHONE_STATUSES) | set(IN_PERSON_STATUSES)
    if furthest or current:
        wanted |= set(REPORTABLE_STAGES)
    s = distinct_submissions(submission, partitions).withColumnRenamed("creation_date", "sub_created")
    h = distinct_history(history, sorted(wanted), partitions)
    hs = h.join(s, SID)
    st, ts, cur = F.col("status"), F.col("creation_date"), F.col("submission_status")
    aggs: list[Column] = []
    if interviews:
        aggs += [F.count_if(st.isin(list(PHONE_STATUSES))).alias("phone_rows"),
                 F.count_if(st.isin(list(IN_PERSON_STATUSES))).alias("in_person_rows")]
    for status in REPORTABLE_STAGES:
        if furthest:
            aggs.append(F.max(F.when(st == status, ts)).alias("ever_" + _tag(status)))
        if current and status in ACTIVE_STATUSES:
            aggs.append(F.max(F.when((st == status) & (cur == status), ts))
                        .alias("now_" + _tag(status)))
    return hs.groupBy(SID, PID, "sub_created").agg(*aggs)


def _furthest(prefix: str, name: str) -> list[Column]:
    """Pick the highest stage with a time set, from per-status max columns."""
    statuses = [s for s, _ in _BY_STAGE_DESC]
    label = F.coalesce(*[F.when(F.col(prefix + _tag(s)).isNotNull(), F.lit(s)) for s in statuses])
    when = F.coalesce(*[F.col(prefix + _tag(s)) for s in statuses])
    return [label.alias(name), when.alias(name + "_date")]


def _max_by_status(prefix: str, statuses) -> list[Column]:
    return [F.max(prefix + _tag(s)).alias(prefix + _tag(s)) for s in statuses]


def submission_counts(submission: DataFrame) -> DataFrame:
    """Per posting: first and last submission time, total submissions and the
    numbers of submissions whose current status is unopened, opened, rejected,
    active or in an interview stage (NULL rather than 0 when none)."""
    s = distinct_submissions(submission)
    return s.groupBy(PID).agg(*_status_count_aggs()).select(
        PID, "submissions_first_date", "submissions_last_date", "submissions_total",
        "submissions_unopened", "submissions_opened", "submissions_rejected",
        "submissions_active", "active_interviews")


def _status_count_aggs() -> list[Column]:
    cur = F.col("submission_status")

    def nonzero(cond: Column) -> Column:
        return F.nullif(F.count_if(cond), F.lit(0))

    return [
        F.min("creation_date").alias("submissions_first_date"),
        F.max("creation_date").alias("submissions_last_date"),
        F.count(F.lit(1)).alias("submissions_total"),
        nonzero(cur == UNOPENED_STATUS).alias("submissions_unopened"),
        nonzero(cur.isNotNull() & ~one_of(cur, NOT_OPENED_STATUSES)).alias("submissions_opened"),
        nonzero(one_of(cur, REJECTED_STATUSES)).alias("submissions_rejected"),
        nonzero(one_of(cur, ACTIVE_STATUSES)).alias("submissions_active"),
        nonzero(one_of(cur, ACTIVE_INTERVIEW_STATUSES)).alias("active_interviews"),
    ]


def interview_funnel(submission: DataFrame, history: DataFrame) -> DataFrame:
    """Per posting with interview history: submissions that reached an
    interview, phone and in-person history rows, and the earliest creation
    time of an interviewed submission."""
    per_sub = history_by_submission(submission, history, furthest=False, current=False)
    interviewed = per_sub.where((F.col("phone_rows") + F.col("in_person_rows")) > 0)
    return interviewed.groupBy(PID).agg(
        F.count(F.lit(1)).alias("total_interviews"),
        F.sum("phone_rows").alias("phone_interviews"),
        F.sum("in_person_rows").alias("in_person_interviews"),
        F.min("sub_created").alias("earliest_interview_date"),
    )


def furthest_status(submission: DataFrame, history: DataFrame) -> DataFrame:
    """Per posting: the furthest reportable stage any submission ever reached,
    and the latest time it was reached."""
    per_sub = history_by_submission(submission, history, current=False, interviews=False)
    per_posting = per_sub.groupBy(PID).agg(*_max_by_status("ever_", REPORTABLE_STAGES))
    return (per_posting.select(PID, *_furthest("ever_", "furthest_status"))
            .where(F.col("furthest_status").isNotNull()))


def current_furthest_status(submission: DataFrame, history: DataFrame) -> DataFrame:
    """Per posting: the furthest reportable stage an active submission holds
    now, and when it entered that stage (its latest history row of it)."""
    per_sub = history_by_submission(submission, history, furthest=False, interviews=False)
    per_posting = per_sub.groupBy(PID).agg(*_max_by_status("now_", REPORTABLE_STAGES))
    return (per_posting.select(PID, *_furthest("now_", "current_furthest_status"))
            .where(F.col("current_furthest_status").isNotNull()))


SUMMARY_COLUMNS = [
    "job_posting_id", "submissions_first_date", "submissions_last_date", "submissions_total",
    "submissions_unopened", "active_interviews", "total_interviews", "submissions_active",
    "current_furthest_status", "current_furthest_status_date", "furthest_status",
    "furthest_status_date", "earliest_interview_date", "phone_interviews",
    "in_person_interviews", "interview_rate", "submissions_opened", "submissions_rejected",
]


def posting_submission_summary(submission: DataFrame, history: DataFrame) -> DataFrame:
    """The hiring funnel, one row per posting that has a submission.

    Combines the status counts, interview counts and both furthest stages in a
    single aggregation over submissions left-joined to their per-submission
    history summary, then adds the interview rate. Active interviews is NULL
    when the posting has no interview history, as in the funnel's definition.
    """
    partitions = partitions_for(submission, history)
    s = distinct_submissions(submission, partitions)
    per_sub = history_by_submission(submission, history, partitions=partitions).drop(PID, "sub_created")
    joined = s.join(per_sub, SID, "left")
    interviewed = (F.coalesce(F.col("phone_rows"), F.lit(0))
                   + F.coalesce(F.col("in_person_rows"), F.lit(0))) > 0
    agg = joined.groupBy(PID).agg(
        *_status_count_aggs(),
        F.count_if(interviewed).alias("n_interviewed"),
        F.sum("phone_rows").alias("phone_rows"),
        F.sum("in_person_rows").alias("in_person_rows"),
        F.min(F.when(interviewed, F.col("creation_date"))).alias("earliest_interview_date"),
        *_max_by_status("ever_", REPORTABLE_STAGES),
        *_max_by_status("now_", REPORTABLE_STAGES),
    )
    has_interviews = F.col("n_interviewed") > 0
    total_interviews = F.when(has_interviews, F.col("n_interviewed"))
    out = agg.select(
        PID, "submissions_first_date", "submissions_last_date", "submissions_total",
        "submissions_unopened",
        F.when(has_interviews, F.col("active_interviews")).alias("active_interviews"),
        total_interviews.alias("total_interviews"),
        "submissions_active",
        *_furthest("now_", "current_furthest_status"),
        *_furthest("ever_", "furthest_status"),
        "earliest_interview_date",
        F.when(has_interviews, F.col("phone_rows")).alias("phone_interviews"),
        F.when(has_interviews, F.col("in_person_rows")).alias("in_person_interviews"),
        F.when(has_interviews, ratio_2dp(F.col("n_interviewed"), F.col("submissions_total")))
         .otherwise(F.lit(0.0)).alias("interview_rate"),
        "submissions_opened", "submissions_rejected",
    )
    return out.select(SUMMARY_COLUMNS)


def employer_funnel_rollup(job_posting: DataFrame, submission: DataFrame,
                           history: DataFrame) -> DataFrame:
    """Per employer company: postings with submissions, submissions, interviewed
    submissions and hired submissions.

    Submissions are reduced per posting before they meet the postings, so the
    join to the posting's company sees one row per posting however hot the
    posting is; a second aggregation rolls postings up per company. Neither
    needs a distinct count.
    """
    partitions = partitions_for(submission, history)
    s = distinct_submissions(submission, partitions)
    per_sub = history_by_submission(submission, history, furthest=False, current=False, partitions=partitions)
    interviewed = per_sub.where((F.col("phone_rows") + F.col("in_person_rows")) > 0).select(
        SID, F.lit(True).alias("interviewed"))
    per_posting = (s.join(interviewed, SID, "left").groupBy(PID).agg(
        F.count(F.lit(1)).alias("subs"),
        F.count_if(F.col("interviewed").eqNullSafe(True)).alias("interviewed"),
        F.count_if(one_of("submission_status", HIRED_STATUSES)).alias("hired")))
    postings = job_posting.select(PID, "company_id")
    return per_posting.join(postings, PID).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("postings_with_submissions"),
        F.sum("subs").alias("submissions_total"),
        F.sum("interviewed").alias("interviewed_submissions"),
        F.sum("hired").alias("hired_submissions"),
    )


def approx_distinct_candidates(job_posting: DataFrame, submission: DataFrame,
                               lg_config_k: int = 16) -> DataFrame:
    """Per employer company, an estimate of distinct candidates submitted.

    Each posting's candidates are folded into a mergeable HyperLogLog sketch
    (combined map-side), the posting's company is attached to one sketch per
    posting, and the sketches are unioned per company. A hot posting thus
    never reaches the join as more than one row. ``lg_config_k`` 16 keeps
    the relative standard error near 0.4%; small cardinalities are exact.
    """
    sketches = (submission.select(PID, "candidate_id").groupBy(PID)
                .agg(F.hll_sketch_agg("candidate_id", lg_config_k).alias("sketch")))
    postings = job_posting.select(PID, "company_id")
    return (sketches.join(postings, PID).groupBy("company_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long")
                 .alias("approx_candidates")))

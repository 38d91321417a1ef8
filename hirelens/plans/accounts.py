"""Accounts made of several companies, what they owe, and where their hiring stalls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.scalars import add_days, floor_at, run_date
from hirelens.operators.joins import salted_lookup
from hirelens.operators.rows import drop_copies, partitions_for, saved
from hirelens.plans.codes import MIN_DUE_TERM_DAYS, SPEND_TYPES, SPLIT_PLACEMENT
from hirelens.plans.ledger import employer_spend

SID, PID, CID = "submission_id", "job_posting_id", "company_id"
MONEY = T.DecimalType(28, 2)
MICROS_PER_DAY = 86_400_000_000


def top_companies(company: DataFrame) -> DataFrame:
    """``company_id, account_id``: the topmost parent of every company.

    A company without a known parent is its own account. Where parents lead into a loop, the
    account is the lowest id in the loop. Each round doubles how far a company sees, so even long
    chains take few rounds, and only companies that don't see a top yet take part.
    """
    parents = company.select(F.col(CID).alias("up"), F.lit(True).alias("known"))
    seen = salted_lookup(company.select(CID, F.col("parent_id").alias("up")), parents, "up", CID).select(
        CID, F.when(F.col("known"), F.col("up")).otherwise(F.col(CID)).alias("up"),
        F.coalesce("known", F.lit(False)).alias("open")).withColumn("low", F.col("up"))
    steps = 1
    while True:
        seen = saved(seen)
        # What is left open in the end are loops and what leads into them.
        if steps > 2 * seen.where("open").count():
            break
        ahead = seen.select(F.col(CID).alias("up"), F.col("up").alias("next"), F.col("low").alias("next_low"),
                            F.col("open").alias("next_open"))
        further = salted_lookup(seen.where("open"), ahead, "up", CID).select(
            CID, F.col("next").alias("up"), F.col("next_open").alias("open"), F.least("low", "next_low").alias("low"))
        seen = seen.where("NOT open").unionByName(further)
        steps *= 2
    # After that many steps from inside a loop, the lowest id met is the lowest of the loop.
    loops = seen.select(F.col(CID).alias("up"), F.col("low").alias("lowest"))
    return salted_lookup(seen, loops, "up", CID).select(
        CID, F.when(F.col("open"), F.col("lowest")).otherwise(F.col("up")).alias("account_id"))


def account_tree_rollup(company: DataFrame, job_posting: DataFrame, submission: DataFrame, hire: DataFrame,
                        ledger: DataFrame) -> DataFrame:
    """Per account: its companies, their postings, the hires on them and what employers spent.

    Everything is summed per posting and then per company before it meets the next table, so a
    posting with many submissions or a company with many postings is one row in each join.
    """
    accounts = top_companies(company)
    hires = hire.groupBy(SID).agg(F.count("*").alias("hires"))
    facts = hires.join(employer_spend(ledger, company), SID, "full")
    per_posting = (drop_copies(submission.select(SID, PID), SID).join(facts, SID)
                   .groupBy(PID).agg(F.sum("hires").alias("hires"), F.sum("employer_spend").alias("employer_spend")))
    per_company = (job_posting.select(PID, CID).join(per_posting, PID, "left").groupBy(CID)
                   .agg(F.count("*").alias("postings"), F.sum("hires").alias("hires"),
                        F.sum("employer_spend").alias("employer_spend")))
    none = F.lit(0).cast("long")
    return (accounts.join(per_company, CID, "left").groupBy("account_id")
            .agg(F.count("*").alias("companies"), F.coalesce(F.sum("postings"), none).alias("postings"),
                 F.coalesce(F.sum("hires"), none).alias("hires"),
                 F.sum("employer_spend").cast("decimal(38,2)").alias("employer_spend")))


def status_durations(history: DataFrame, submission: DataFrame, job_posting: DataFrame) -> DataFrame:
    """Per employer company and status: finished stays, the submissions that had one, and the mean
    and longest stay in days.

    A stay begins with a change to a status and ends with the next change to a different one. A
    submission's last stay is still open and isn't counted. Late history rows take their place by
    the time of the change. Statuses are compared as stored.
    """
    partitions = partitions_for(history, submission)
    changes = drop_copies(history.where("status IS NOT NULL").select(
        SID, "submission_status_history_id", "status", "creation_date"), SID, partitions)
    in_order = Window.partitionBy(SID).orderBy("creation_date", "submission_status_history_id")
    begun = (changes.withColumn("before", F.lag("status").over(in_order))
             .where("before IS NULL OR before != status"))
    stay = F.timestamp_diff("MICROSECOND", "creation_date", F.lead("creation_date").over(in_order))
    # A submission has few changes and few stays; a posting may have very many of both.
    per_submission = (begun.withColumn("stay", stay).where("stay IS NOT NULL").groupBy(SID, "status")
                      .agg(F.count("*").alias("stays"), F.sum(F.col("stay").cast("double")).alias("total"),
                           F.max("stay").alias("longest")))
    sums = lambda stays, submissions: [F.sum(stays).alias("stays"), submissions.alias("submissions"),
                                       F.sum("total").alias("total"), F.max("longest").alias("longest")]
    per_posting = (drop_copies(submission.select(SID, PID), SID, partitions).join(per_submission, SID)
                   .groupBy(PID, "status").agg(*sums("stays", F.count("*"))))
    return (per_posting.join(job_posting.select(PID, CID), PID).groupBy(CID, "status")
            .agg(*sums("stays", F.sum("submissions")))
            .select(CID, "status", "stays", "submissions",
                    (F.col("total") / F.col("stays") / MICROS_PER_DAY).alias("mean_days"),
                    (F.col("longest") / MICROS_PER_DAY).cast("double").alias("longest_days")))


def hire_fee_reconciliation(hire: DataFrame, ledger: DataFrame, company: DataFrame) -> DataFrame:
    """Every hire's fee beside the employer fee that the ledger holds for its submission, split
    placements included, and every submission with such a fee but no hire.

    ``outcome`` is ``No hire``, ``Not posted`` (no ledger line), ``Unknown`` (an amount is missing),
    ``Matched`` or ``Different``. Several hires of one submission are each compared with its whole fee.
    """
    posted = employer_spend(ledger, company, (*SPEND_TYPES, SPLIT_PLACEMENT)).select(
        SID, F.col("employer_spend").cast(MONEY).alias("employer_fee"), F.lit(True).alias("posted"))
    difference = F.col("award") - F.col("employer_fee")
    outcome = (F.when(F.col("hire_id").isNull(), "No hire").when(F.col("posted").isNull(), "Not posted")
               .when(difference.isNull(), "Unknown").when(difference == 0, "Matched").otherwise("Different"))
    return hire.select("hire_id", SID, "award").join(posted, SID, "full").select(
        "hire_id", SID, "award", "employer_fee", difference.cast(MONEY).alias("difference"), outcome.alias("outcome"))


def receivables_aging(rows: DataFrame, person: DataFrame, company: DataFrame, payment: DataFrame,
                      as_of: dt.date | str | None) -> DataFrame:
    """Per hiring manager's company and hire currency: unpaid hires and their fees, by how many
    days they are overdue on the run date.

    ``rows`` are hires with their posting. A hire is unpaid if a payment record says so and none
    says that it was paid, partly paid or refunded; it counts once, however many records it has.
    """
    status = F.col("payment_status")
    unpaid = payment.groupBy("hire_id").agg(
        F.bool_or(status == "U").alias("unpaid"), F.bool_or(status.isin("P", "PP", "R")).alias("settled")
    ).where("unpaid AND NOT settled").select("hire_id")
    terms = (person.select(F.col("person_id").alias("hiring_manager_person_id"), CID)
             .join(company.select(CID, "payment_term"), CID))
    owed = rows.select("hire_id", "hiring_manager_person_id", "hire_date", "currency_code", "award").join(unpaid, "hire_id")
    due = add_days("hire_date", floor_at("payment_term", MIN_DUE_TERM_DAYS))
    days = F.datediff(run_date(as_of), due)
    bands = {"not_due": days <= 0, "late_1_30": days.between(1, 30), "late_31_60": days.between(31, 60),
             "late_61_90": days.between(61, 90), "late_over_90": days > 90, "no_due_date": days.isNull()}

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)

    return (owed.join(terms, "hiring_manager_person_id")
            .groupBy(CID, F.upper(F.trim("currency_code")).alias("currency_code"))
            .agg(F.count("*").alias("unpaid_hires"), total(F.col("award")).alias("unpaid_amount"),
                 *[total(F.when(test, F.col("award"))).alias(name) for name, test in bands.items()]))


def duplicate_candidate_claims(submission: DataFrame, person: DataFrame) -> DataFrame:
    """Per posting and candidate submitted by two or more agencies: how many agencies and
    submissions, and the earliest submission with its agency. Submissions whose recruiter is
    unknown are left out."""
    claims = drop_copies(submission.select(SID, PID, "candidate_id", "recruiter_person_id", "creation_date"), SID)
    agencies = person.select(F.col("person_id").alias("recruiter_person_id"), F.col(CID).alias("agency_id"))
    first = F.min(F.struct("creation_date", SID, "agency_id"))
    return (claims.join(agencies, "recruiter_person_id").groupBy(PID, "candidate_id", "agency_id")
            .agg(F.count("*").alias("submissions"), first.alias("first"))
            .groupBy(PID, "candidate_id")
            .agg(F.count("*").alias("agencies"), F.sum("submissions").alias("submissions"), F.min("first").alias("first"))
            .where("agencies > 1")
            .select(PID, "candidate_id", "agencies", "submissions", F.col("first.submission_id").alias("first_submission_id"),
                    F.col("first.agency_id").alias("first_agency_id"), F.col("first.creation_date").alias("first_date")))

"""Employer and hiring-manager reports: posting spans, quarterly posting
counts, posting measures per user and login recency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.rows import drop_copies
from hirelens.functions.scalars import days_between, one_of, run_date, run_midnight, value_map
from hirelens.plans.codes import (
    ACTIVE_INTERVIEW_STATUSES, ACTIVE_STATUSES, DEAD_POSTING_STATUSES, DEFAULT_USER_SOURCE,
    USER_SOURCE_LABELS,
)
from hirelens.plans.currency import posted_at

PID = "job_posting_id"
USER = "hiring_manager_person_id"


def live_postings(job_posting: DataFrame) -> DataFrame:
    """Postings with a known status other than draft, deleted draft or test."""
    status = F.col("posting_status_code")
    return job_posting.where(status.isNotNull() & ~status.isin(list(DEAD_POSTING_STATUSES)))


def employer_posting_span(company: DataFrame, job_posting: DataFrame) -> DataFrame:
    """First and last posting time of every employer company (NULL without
    live postings), with the company's name, customer type and creation time."""
    when = posted_at(F.col("posting_effective_date"), F.col("creation_date"))
    spans = live_postings(job_posting).groupBy("company_id").agg(
        F.min(when).alias("first_post_at"), F.max(when).alias("last_post_at"))
    employers = company.where(F.col("company_type_code") == "E").select(
        "company_id", F.col("name").alias("employer_name"),
        F.col("workflow_handler_name").alias("customer_type"),
        F.col("creation_date").alias("employer_created"))
    return employers.join(spans, "company_id", "left")


def quarter_counts(created: Column, as_of: dt.date | str | None) -> list[Column]:
    """Counts of rows created in each quarter of the run date's year, and in
    the whole year (which is what the year-to-date column has always shown)."""
    in_year = F.year(created) == F.year(run_date(as_of))
    q = F.quarter(created)
    return [F.count_if(in_year & (q == i)).alias(f"q{i}_posts") for i in (1, 2, 3, 4)] + [
        F.count_if(in_year).alias("year_posts")]


def posting_quarter_counts(job_posting: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per hiring manager with any posting: postings created in each quarter of
    the run date's year and in that year."""
    return job_posting.groupBy(USER).agg(*quarter_counts(F.col("creation_date"), as_of))


def email_suppression(person: DataFrame, as_of: dt.date | str | None,
                      suppressions: DataFrame | None = None) -> DataFrame:
    """Days since each user's last login and two suppression indicators: 1 when
    their exact email address is on an active suppression list, and 1 when it
    is suppressed and the user has not logged in for over 90 days.

    ``suppressions`` holds ``email_address`` values that are suppressed now;
    without it no address is suppressed and both indicators are 0.
    """
    idle = days_between(F.col("last_login"), run_date(as_of))
    rows = person.select("person_id", "email_address", idle.alias("days_since_login"))
    if suppressions is None:
        flagged = rows.withColumn("suppressed", F.lit(False))
    else:
        listed = suppressions.select("email_address").distinct().withColumn("suppressed", F.lit(True))
        flagged = (rows.join(listed, "email_address", "left")
                   .withColumn("suppressed", F.coalesce(F.col("suppressed"), F.lit(False))))
    return flagged.select(
        "person_id", "days_since_login",
        F.col("suppressed").cast("int").alias("email_suppressed"),
        (F.col("suppressed") & (F.col("days_since_login") > 90)).cast("int")
        .alias("suppressed_and_idle"))


def user_posting_kpis(job_posting: DataFrame, submission: DataFrame, person: DataFrame,
                      hire: DataFrame, hire_message: DataFrame, message: DataFrame,
                      posting_detail: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Twenty-one posting measures per employer user (hiring manager).

    Facts are reduced per posting first (submissions, agencies engaged,
    hires, pending and overdue award requests), with map-side partial
    aggregation, then rolled up per user, so no posting is collected whole.
    Engagement means a recruiting agency that submitted a candidate; a
    competition posting has two or more engaged agencies. A posting had its
    intake when one of its sessions took place, however its status is written.
    """
    subs = drop_copies(submission.select("submission_id", PID, "recruiter_person_id",
                                         "submission_status"), "submission_id")
    agencies = person.select(F.col("person_id").alias("recruiter_person_id"),
                             F.col("company_id").alias("agency_id"))
    cur = F.col("submission_status")
    per_posting_subs = (subs.join(agencies, "recruiter_person_id", "left")
                        .groupBy(PID, "agency_id").agg(
                            F.count(F.lit(1)).alias("n"),
                            F.count_if(one_of(cur, ACTIVE_STATUSES)).alias("active"),
                            F.count_if(one_of(cur, ACTIVE_INTERVIEW_STATUSES)).alias("interviews"))
                        .groupBy(PID).agg(
                            F.sum("n").alias("submissions"),
                            F.count("agency_id").alias("engaged_agencies"),
                            F.sum("active").alias("active_submissions"),
                            F.sum("interviews").alias("active_interviews")))
    hires_per_posting = (hire.select("submission_id").join(subs.select("submission_id", PID),
                                                           "submission_id")
                         .groupBy(PID).agg(F.count(F.lit(1)).alias("hires")))
    coded = (message.where(F.col("parent_message_id").isNotNull()
                           & F.col("hire_response_type_code").isNotNull())
             .select(F.col("parent_message_id").alias("message_id")).distinct()
             .withColumn("answered", F.lit(True)))
    pending = (hire_message.select("message_id", "submission_id", "hire_date")
               .join(coded, "message_id", "left").where(F.col("answered").isNull())
               .join(subs.select("submission_id", PID), "submission_id")
               .groupBy(PID).agg(
                   F.count(F.lit(1)).alias("pending_requests"),
                   F.count_if(F.col("hire_date") < run_midnight(as_of)).alias("overdue_pending")))
    details = posting_detail.select(
        PID, F.col("initial_marketplace_date").isNotNull().alias("on_marketplace"),
        F.exists("intake_sessions", lambda s: F.upper(F.trim(s["status"])) == "OCCURRED").alias("had_intake"))
    facts = (job_posting.select(PID, USER, "posting_status_code", "bounty", "flat_fee_flag",
                                "creation_date", "posting_effective_date")
             .join(per_posting_subs, PID, "left").join(hires_per_posting, PID, "left")
             .join(pending, PID, "left").join(details, PID, "left"))
    is_open = F.col("posting_status_code") == "O"
    when = posted_at(F.col("posting_effective_date"), F.col("creation_date"))
    fee = F.when(F.col("flat_fee_flag") == "Y", F.col("bounty"))
    engaged = F.coalesce(F.col("engaged_agencies"), F.lit(0))
    return facts.groupBy(USER).agg(
        F.min(when).alias("first_post_at"),
        F.max(when).alias("last_post_at"),
        F.count(F.lit(1)).alias("postings"),
        F.sum(fee).alias("flat_fees"),
        F.sum(F.coalesce(F.col("hires"), F.lit(0))).alias("hires"),
        F.sum(F.coalesce(F.col("overdue_pending"), F.lit(0))).alias("overdue_pending_awards"),
        F.count_if(is_open).alias("open_postings"),
        F.sum(F.when(is_open, fee)).alias("open_flat_fees"),
        F.count_if(is_open & (engaged < 1)).alias("open_without_engagement"),
        F.count_if(is_open & (F.coalesce(F.col("active_submissions"), F.lit(0)) < 1))
         .alias("open_without_active_submission"),
        F.count_if(is_open & F.col("on_marketplace")).alias("open_on_marketplace"),
        F.count_if("had_intake").alias("intake_postings"),
        F.count_if(engaged >= 2).alias("competition_postings"),
        F.count_if(F.col("posting_status_code") == "AH").alias("ats_hold_postings"),
        F.count_if(F.coalesce(F.col("active_interviews"), F.lit(0)) > 0)
         .alias("postings_with_active_interview"),
        F.count_if(F.coalesce(F.col("pending_requests"), F.lit(0)) > 0)
         .alias("postings_with_pending_request"),
        *quarter_counts(F.col("creation_date"), as_of),
    )


def user_engagement_metrics(kpis: DataFrame, person: DataFrame,
                            as_of: dt.date | str | None) -> DataFrame:
    """Per employer user: share of postings that had an intake session and that
    have competition (percent, 0 without postings), days until the account is
    considered dropped (days since last login plus 30) and the user source
    named by the user's workflow handler."""
    postings = F.col("postings")

    def pct(n: Column) -> Column:
        return F.coalesce(F.try_divide(n * F.lit(100.0), postings), F.lit(0.0))

    users = person.select(F.col("person_id").alias(USER), "last_login", "workflow_handler_name")
    source = value_map("workflow_handler_name", USER_SOURCE_LABELS, default=DEFAULT_USER_SOURCE)
    return kpis.join(users, USER, "left").select(
        USER,
        pct(F.col("intake_postings")).alias("intake_pct"),
        pct(F.col("competition_postings")).alias("competition_pct"),
        (days_between(F.col("last_login"), run_date(as_of)) + 30).alias("days_till_drop"),
        source.alias("user_source"))

"""Hires: vendor contracts, payment timeliness, cycle times, fiscal periods,
US-dollar awards and ledger nets.

"Hire rows" are hires whose submission (exact repeats once) and posting exist,
one row per hire. Payment records may repeat exactly and a hire can have
several; they are deduplicated after hash-partitioning on ``hire_id`` so the
join to the hire rows needs no further shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators.rows import drop_copies
from hirelens.functions.scalars import (
    add_days, days_between, elapsed_days, fiscal_year, floor_at, is_y, run_date, value_map,
)
from hirelens.operators.joins import party_interval_matches, with_parts
from hirelens.plans import ledger as L
from hirelens.plans.awards import placement_label, replies
from hirelens.plans.codes import (
    ADJUSTED_PAYMENT_LABELS, MIN_DUE_TERM_DAYS, PAYMENT_LABELS, VENDOR_TYPE_MAP,
)
from hirelens.plans.currency import (
    award_probe_time, posted_at, to_usd, usd_intervals, with_usd_rate,
)

HID = "hire_id"
SID = "submission_id"
PID = "job_posting_id"
USD_MONEY = T.DecimalType(18, 2)
ON_TIME, LATE = "Paid - On Time", "Paid - Late"


def hire_rows(hire: DataFrame, submission: DataFrame, job_posting: DataFrame) -> DataFrame:
    """Hires whose submission and posting exist, with their attributes."""
    subs = drop_copies(submission.select(SID, PID, "recruiter_person_id",
                                         F.col("creation_date").alias("sub_created")), SID)
    post = job_posting.select(
        PID, F.col("company_id").alias("posting_company_id"), "hiring_manager_person_id",
        F.col("currency_code").alias("posting_currency"),
        F.col("creation_date").alias("posting_created"), "posting_effective_date")
    return (hire.join(subs, SID).join(post, PID)
            .withColumn("posted_at", posted_at(F.col("posting_effective_date"),
                                               F.col("posting_created"))))


def with_parties(rows: DataFrame, person: DataFrame) -> DataFrame:
    """Add the hiring manager's company and the recruiter's company and
    activation time (NULL when the person is unknown)."""
    managers = person.select(F.col("person_id").alias("hiring_manager_person_id"),
                             F.col("company_id").alias("manager_company_id"))
    recruiters = person.select(F.col("person_id").alias("recruiter_person_id"),
                               F.col("company_id").alias("recruiter_company_id"),
                               F.col("initial_activation_date").alias("recruiter_activation"))
    return (rows.join(managers, "hiring_manager_person_id", "left")
            .join(recruiters, "recruiter_person_id", "left"))


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Payment records without exact repeats, hash-partitioned by hire."""
    return payment.repartition(HID).distinct()


# Contracts --------------------------------------------------------------------------

def _vendor_matches(rows: DataFrame, contract: DataFrame, at: str, keep) -> DataFrame:
    return party_interval_matches(rows, HID, at, ["manager_company_id"],
                                  ["recruiter_person_id", "recruiter_company_id"],
                                  contract, symmetric=False, keep=keep)


def contract_interval_match(rows: DataFrame, contract: DataFrame) -> DataFrame:
    """Each hire with the contracts in force at its start date from the hiring
    manager's company to the recruiter or the recruiter's company."""
    matches = _vendor_matches(rows, contract, "hire_date", ("contract_id",))
    return (with_parts(rows.select(HID), HID, matches)
            .select(HID, "contract_id", F.col("contract_id").isNotNull().alias("vendor_contract")))


def vendor_terms(rows: DataFrame, contract: DataFrame, ledger: DataFrame) -> DataFrame:
    """Preferred or Marketplace by contract at the start date, and the vendor
    type implied by the placement type of the hire's latest placement."""
    at_start = contract_interval_match(rows, contract)
    at_submission = (_vendor_matches(rows, contract, "sub_created", ("start_date", "sub_created"))
                     .groupBy(HID).agg(F.bool_or(F.col("start_date") < F.col("sub_created"))
                                       .alias("contract_before_submission")))
    latest = L.latest_placement_transaction(ledger).select(SID, "transaction_type_id")
    typed = with_parts(rows.select(HID, SID, "sub_created", "recruiter_activation"), SID, latest)
    typed = with_parts(typed, HID, at_submission)
    days = days_between(F.col("recruiter_activation"), F.col("sub_created"))
    label = placement_label(F.col("transaction_type_id"), days, F.col("recruiter_activation"),
                            F.col("sub_created"),
                            F.coalesce(F.col("contract_before_submission"), F.lit(False)))
    typed = typed.select(HID, label.alias("placement_type"))
    return (with_parts(at_start, HID, typed).select(
        HID, "contract_id",
        F.when(F.col("vendor_contract"), F.lit("Preferred")).otherwise(F.lit("Marketplace"))
        .alias("contract_terms"),
        "placement_type",
        value_map("placement_type", VENDOR_TYPE_MAP, keep_unmatched=True).alias("vendor_type")))


# Payments ---------------------------------------------------------------------------

def unadjusted_status(hire_date: Column, on_time: Column) -> Column:
    """Payment status against the payment term: a paid record is late only
    when it is not counted as on time and was last paid after the on-time date."""
    code = F.col("payment_status")
    paid = (F.when(is_y("count_as_on_time") | hire_date.isNull(), F.lit(ON_TIME))
            .when(F.col("last_payment_date") > on_time, F.lit(LATE))
            .otherwise(F.lit(ON_TIME)))
    return F.when(code == "P", paid).otherwise(value_map(code, PAYMENT_LABELS))


def adjusted_status(hire_created: Column) -> Column:
    """Payment status against the hire's creation time. Codes it cannot judge
    are kept as they are."""
    code, cat, last = F.col("payment_status"), F.col("count_as_on_time"), F.col("last_payment_date")
    paid = code == "P"
    return (F.when(paid & (cat == "Y"), F.lit(ON_TIME))
            .when(paid & (cat == "N") & (last <= hire_created), F.lit(ON_TIME))
            .when(paid & (cat == "N") & (last > hire_created), F.lit(LATE))
            .otherwise(value_map(code, ADJUSTED_PAYMENT_LABELS, keep_unmatched=True)))


def payment_status_columns() -> dict[str, Column]:
    """On-time and due dates and both payment statuses, from ``hire_date``,
    ``term`` (the manager company's payment term), ``hire_created`` and the
    payment record's columns."""
    term, hire_date = F.col("term"), F.col("hire_date")
    on_time = add_days(hire_date, "term")
    due = F.when(term.isNotNull(), add_days(hire_date, F.greatest(term, F.lit(MIN_DUE_TERM_DAYS))))
    return {
        "on_time_date": on_time,
        "due_date": due,
        "unadjusted_status": unadjusted_status(hire_date, on_time),
        "adjusted_status": adjusted_status(F.col("hire_created")),
    }


def hire_payments(rows: DataFrame, person: DataFrame, company: DataFrame,
                  payment: DataFrame) -> DataFrame:
    """Hire rows with each distinct payment record, the manager's company and
    payment term, the on-time and due dates and both payment statuses."""
    managers = person.select(F.col("person_id").alias("hiring_manager_person_id"),
                             F.col("company_id").alias("manager_company_id"))
    terms = company.select(F.col("company_id").alias("manager_company_id"),
                           F.col("payment_term").alias("term"))
    pay = distinct_payments(payment).select(
        HID, "payment_status", "count_as_on_time", "last_payment_date")
    base = (rows.select(HID, "hire_date", F.col("creation_date").alias("hire_created"),
                        "hiring_manager_person_id")
            .join(managers, "hiring_manager_person_id").join(terms, "manager_company_id")
            .join(pay, HID))
    return base.withColumns(payment_status_columns())


PAYMENT_TIMELINESS_COLUMNS = [HID, "payment_status", "count_as_on_time", "last_payment_date",
                              "on_time_date", "due_date", "unadjusted_status"]


def payment_timeliness(rows, person, company, payment) -> DataFrame:
    return hire_payments(rows, person, company, payment).select(PAYMENT_TIMELINESS_COLUMNS)


def adjusted_payment_status(hire: DataFrame, payment: DataFrame) -> DataFrame:
    """Each hire and distinct payment record with the status judged against the
    hire's creation time."""
    pay = distinct_payments(payment).select(HID, "payment_status", "count_as_on_time",
                                            "last_payment_date")
    rows = hire.select(HID, F.col("creation_date").alias("hire_created")).join(pay, HID)
    return rows.select(HID, "payment_status", "count_as_on_time", "last_payment_date",
                       adjusted_status(F.col("hire_created")).alias("adjusted_status"))


def hire_payment_table(rows, person, company, payment, ledger) -> DataFrame:
    """The stored hire payment table: timeliness, both statuses and the
    revenue-modified flag for each hire and payment record."""
    pays = hire_payments(rows, person, company, payment)
    flags = L.revenue_modified_flag(rows.select(HID, SID), ledger)
    return pays.join(flags, HID, "left").select(
        *PAYMENT_TIMELINESS_COLUMNS, "adjusted_status", "revmod_flag")


def payment_late_rate_by_employer(rows, person, company, payment) -> DataFrame:
    """Per hiring manager's company and start year: paid records and how many
    were late under the payment-term rule."""
    pays = hire_payments(rows, person, company, payment)
    status = F.col("unadjusted_status")
    agg = (pays.where(status.isin(ON_TIME, LATE))
           .groupBy(F.col("manager_company_id").alias("company_id"),
                    F.year("hire_date").alias("start_year"))
           .agg(F.count(F.lit(1)).alias("paid_records"),
                F.count_if(status == LATE).alias("late_records")))
    return agg.withColumn("late_share",
                          (F.col("late_records") / F.col("paid_records")).cast("double"))


# Cycle times and periods --------------------------------------------------------------

def hire_cycle_times(rows: DataFrame, hire_message: DataFrame, message: DataFrame) -> DataFrame:
    """Whole days from posting creation to the submission, the first
    acceptance of an award, the start date; and from the first accepted
    offer back to the posting (negative for offers after posting)."""
    accepted = (replies(message).where(F.col("response_code") == "A")
                .groupBy("request_message_id").agg(F.min("reply_date").alias("accepted")))
    per_sub = (hire_message.select(SID, F.col("message_id").alias("request_message_id"),
                                   "offer_accepted_date")
               .join(accepted, "request_message_id", "left")
               .groupBy(SID).agg(F.min("accepted").alias("accepted"),
                                 F.min("offer_accepted_date").alias("offer")))
    p = F.col("posting_created")
    start = elapsed_days(p, F.col("hire_date"))
    return with_parts(rows, SID, per_sub).select(
        HID,
        elapsed_days(p, F.col("sub_created")).alias("time_to_inbox"),
        elapsed_days(p, F.col("accepted")).alias("time_to_fill_on_award"),
        start.alias("time_to_start"),
        floor_at(start, 0).alias("time_to_fill_on_start"),
        elapsed_days(F.col("offer"), p).alias("time_to_offer_accepted"))


def fiscal_year_of_start(hire: DataFrame) -> DataFrame:
    return hire.select(HID, fiscal_year("hire_date", 4).alias("fiscal_year_apr"),
                       fiscal_year("hire_date", 6).alias("fiscal_year_jun"))


def with_award_usd(rows: DataFrame, conversion_rate: DataFrame,
                   as_of: dt.date | str | None) -> DataFrame:
    """Add the hire's USD rate (hire currency, probed at the posting time for a
    future start, else at the later of the hire's creation month and the start
    date) as ``hire_usd_rate``, and the date of the matched rate as ``rate_date``."""
    probe = award_probe_time(F.col("hire_date"), F.col("creation_date"), F.col("posted_at"), as_of)
    return with_usd_rate(rows.withColumn("hire_probe_time", probe), "currency_code",
                         "hire_probe_time", usd_intervals(conversion_rate), rate="hire_usd_rate",
                         matched_date="rate_date")


def period_award_buckets(rows: DataFrame, conversion_rate: DataFrame,
                         as_of: dt.date | str | None) -> DataFrame:
    """The hire's USD award placed in current and prior fiscal (April and June
    years) and calendar year buckets relative to the run date, with flags for
    fiscal years inside the reporting range."""
    fx = with_award_usd(rows, conversion_rate, as_of)
    run = run_date(as_of)
    y, m = F.year(run), F.month(run)
    award = to_usd(F.col("award"), F.col("hire_usd_rate"))
    start_year = F.year("hire_date")
    cutoff = F.when(m <= 2, y - 3).otherwise(y - 2)
    cols: dict[str, Column] = {"award_usd": award}
    buckets: dict[str, Column] = {}
    for tag, start_month, early_until in (("apr", 4, 2), ("jun", 6, 5)):
        fy = fiscal_year("hire_date", start_month)
        early = m <= early_until
        current = F.when(early, fy - 1).otherwise(fy)
        prior = current - 1
        in_range = (fy > cutoff) & (~early | (fy < y))
        cols[f"in_range_{tag}"] = F.when(in_range, F.lit("YES")).otherwise(F.lit("NO"))
        buckets[f"award_current_fy_{tag}"] = current
        buckets[f"award_prior_fy_{tag}"] = prior
    buckets["award_current_year"] = y
    buckets["award_prior_year"] = y - 1
    zero = F.lit(0).cast(USD_MONEY)
    for name, year in buckets.items():
        cols[name] = F.when(start_year == year, award).otherwise(zero)
    out = fx.select(HID, *[v.alias(k) for k, v in cols.items()])
    return out.select(HID, "in_range_apr", "in_range_jun", "award_usd", "award_current_fy_apr",
                      "award_prior_fy_apr", "award_current_fy_jun", "award_prior_fy_jun",
                      "award_current_year", "award_prior_year")


# Ledger ------------------------------------------------------------------------------

def hire_ledger_nets(rows: DataFrame, ledger: DataFrame, company: DataFrame,
                     conversion_rate: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Nets of each hire's latest placement transaction, local and USD."""
    latest = L.latest_placement_transaction(ledger).select(SID, "transaction_id")
    with_txn = rows.join(latest, SID)
    nets = L.hire_transaction_nets(ledger, company)
    fx = with_award_usd(with_txn.join(nets, "transaction_id", "left"), conversion_rate, as_of)
    rate = F.col("hire_usd_rate")
    sides = ["platform_net", "recruiter_net", "employer_net"]
    return fx.select(HID, "transaction_id", *sides,
                     *[to_usd(F.col(s), rate).alias(s + "_usd") for s in sides])


def approx_time_to_hire_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per employer company, approximate median and 90th percentile of days
    from posting creation to start. The quantile sketches merge map-side, so a
    large company costs a fixed-size summary, not a sort of its hires."""
    days = elapsed_days(F.col("posting_created"), F.col("hire_date"))
    vals = rows.select(F.col("posting_company_id").alias("company_id"), days.alias("d")).where(
        F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return vals.groupBy("company_id").agg(F.count(F.lit(1)).alias("hires"), q.alias("q")).select(
        "company_id", "hires", F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p90_days"))

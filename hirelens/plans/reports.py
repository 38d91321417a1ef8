"""The wide stored reports: the award report, the hire report and the
enriched hire report for reporting tools.

They combine the narrower reports on their keys. Where a narrower report
multiplies rows (several contracts, placement types, replies or payment
records), so does the wide one: each row is one combination, and nothing is
collapsed by picking an arbitrary row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.scalars import rank_of, run_midnight
from hirelens.operators.joins import with_parts
from hirelens.operators.rows import drop_copies, saved
from hirelens.plans import awards as A
from hirelens.plans import details as D
from hirelens.plans import employers as E
from hirelens.plans import hires as H
from hirelens.plans import ledger as L
from hirelens.plans import profiles as P
from hirelens.plans.codes import EXPERIENCE_ORDER, SPEND_TYPES, SPLIT_PLACEMENT
from hirelens.plans.currency import to_usd

AWARD_REPORT_COLUMNS = [
    "hire_message_id", "submission_id", "job_posting_id", "posting_company_id",
    "hiring_manager_person_id", "recruiter_person_id", "recruiter_company_id", "request_date",
    "reply_message_id", "reply_date", "award_response", "hire_date", "salary", "currency_code",
    "salary_percent_award", "fee_type", "percent_display", "fee_amount", "fee_usd", "probe_time",
    "usd_rate", "salary_usd", "reported_date", "reported_rate", "employer_spend", "contract_id",
    "commission", "transaction_id", "transaction_type_id", "placement_type", "retainer_company",
    "retainer_recruiter", "platform_net", "platform_net_usd", "employer_net", "employer_net_usd",
    "recruiter_net", "recruiter_net_usd", "required_answers", "optional_answers",
    *D.PIVOTED_QUESTIONS.values(),
]


def award_report(rows: DataFrame, contract: DataFrame, company: DataFrame, ledger: DataFrame,
                 message: DataFrame, conversion_rate: DataFrame, submission_detail: DataFrame,
                 as_of: dt.date | str | None) -> DataFrame:
    """One row per award request, contract, placement type and reply, with
    response, fee, conversion, reported rate, employer spend, placement type,
    the fee split and the answers to the employer's award questions."""
    wide = A.award_split_rows(rows, contract, company, ledger, message, conversion_rate, as_of)
    spend = L.employer_spend(ledger, company)
    answers = submission_detail.where(F.size("award_answers") > 0).select("submission_id", *D.answer_columns())
    out = (wide.withColumns(A.reported_rate_columns(as_of)).join(spend, "submission_id", "left")
           .join(answers, "submission_id", "left")
           .withColumns({
               "fee_usd": to_usd(F.col("fee_amount"), F.col("usd_rate")),
               "salary_usd": to_usd(F.col("salary"), F.col("usd_rate")),
           }))
    return out.select(AWARD_REPORT_COLUMNS)


def known_parties(hire: DataFrame, submission: DataFrame, job_posting: DataFrame, person: DataFrame,
                  company: DataFrame) -> DataFrame:
    """Hires with their posting, hiring manager and recruiter, all of them and the companies of both
    people being known."""
    rows = H.with_parties(H.hire_rows(hire, submission, job_posting), person)
    for side in ("manager_company_id", "recruiter_company_id"):
        rows = rows.join(company.select(F.col("company_id").alias(side)), side, "left_semi")
    return rows


def accepted_submissions(hire_message: DataFrame, message: DataFrame) -> DataFrame:
    """Submissions with an award request that was accepted."""
    return (hire_message.select("submission_id", F.col("message_id").alias("request_message_id"))
            .join(A.replies(message).where(F.col("response_code") == "A"), "request_message_id")
            .select("submission_id").distinct())


def hires_missing_from_report(hire: DataFrame, submission: DataFrame, job_posting: DataFrame,
                              person: DataFrame, company: DataFrame, payment: DataFrame,
                              hire_message: DataFrame, message: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every hire that :func:`hire_report` leaves out, with all the reasons: an unknown party, no
    payment record, no accepted award, no placement transaction."""
    found = {
        "no_party": known_parties(hire, submission, job_posting, person, company).select("hire_id"),
        "no_payment": payment.select("hire_id").distinct(),
        "no_acceptance": accepted_submissions(hire_message, message),
        "no_transaction": L.latest_placement_transaction(ledger).select("submission_id"),
    }
    rows = hire.select("hire_id", "submission_id", "award", "currency_code")
    for reason, there in found.items():
        rows = (rows.join(there.withColumn("there", F.lit(True)), there.columns[0], "left")
                .withColumn(reason, F.col("there").isNull()).drop("there"))
    return rows.where(" OR ".join(found)).select("hire_id", "award", "currency_code", *found)


HIRE_REPORT_COLUMNS = [
    "hire_id", "submission_id", "job_posting_id", "posting_company_id", "manager_company_id",
    "hiring_manager_person_id", "recruiter_person_id", "comp_owner_id", "hire_date",
    "currency_code", "salary", "salary_percent_award", "award", "purchase_order", "creation_date",
    "payment_status", "award_status", "count_as_on_time", "last_payment_date", "on_time_date",
    "due_date", "unadjusted_status", "adjusted_status", "contract_id", "contract_terms",
    "placement_type", "vendor_type", "hire_usd_rate", "award_usd", "salary_usd",
    "transaction_id", "platform_net", "recruiter_net", "employer_net", "platform_net_usd",
    "recruiter_net_usd", "employer_net_usd", "revmod_flag", "reported_date", "reported_rate",
    "employer_fee", "employer_fee_usd", "worksite_city", "worksite_state", "worksite_country",
]


def hire_report(hire: DataFrame, submission: DataFrame, job_posting: DataFrame,
                person: DataFrame, company: DataFrame, payment: DataFrame,
                hire_message: DataFrame, message: DataFrame, ledger: DataFrame,
                contract: DataFrame, conversion_rate: DataFrame, party_detail: DataFrame,
                as_of: dt.date | str | None) -> DataFrame:
    """Distinct hires that have a payment record, an accepted award reply and a
    placement transaction, with payment statuses, vendor terms, US-dollar
    award and salary, the conversion shown to readers, the nets of the latest
    placement transaction, the employer's fee in the ledger (split placements
    included) and the newest worksite of the hiring manager's company.

    The hire rows are built and stored once, since contract matching needs
    them again; every other part (payment term, payment records, latest
    placement, its nets, revenue modifications) is a per-key table computed
    from its own source and joined on. Repeated payment records are removed
    before the join, so no wide row has to be compared.
    """
    rows = known_parties(hire, submission, job_posting, person, company)
    rows = saved(with_parts(rows, "submission_id", accepted_submissions(hire_message, message), how="left_semi"))
    terms = company.select(F.col("company_id").alias("manager_company_id"),
                           F.col("payment_term").alias("term"))
    pays = H.distinct_payments(payment.select(
        "hire_id", "payment_status", "award_status", "count_as_on_time", "last_payment_date"))
    fees = L.employer_spend(ledger, company, (*SPEND_TYPES, SPLIT_PLACEMENT)).withColumnRenamed(
        "employer_spend", "employer_fee")
    worksites = party_detail.select(F.col("party_id").alias("manager_company_id"), D.newest_address("Worksite").alias("site"))
    latest = L.latest_placement_transaction(ledger).select("submission_id", "transaction_id")
    revmod = L.revenue_modified_totals(ledger)
    df = rows.withColumn("hire_created", F.col("creation_date"))
    df = with_parts(df, "manager_company_id", terms, how="inner")
    df = with_parts(df, "manager_company_id", worksites)
    df = with_parts(df, "hire_id", pays, how="inner")
    df = with_parts(df, "submission_id", latest, how="inner")
    df = with_parts(df, "submission_id", revmod, fees)
    df = with_parts(df, "transaction_id", L.hire_transaction_nets(ledger, company))
    df = H.with_award_usd(df, conversion_rate, as_of).withColumn("usd_rate", F.col("hire_usd_rate"))
    rate = F.col("hire_usd_rate")
    df = df.withColumns({
        **H.payment_status_columns(),
        **A.reported_rate_columns(as_of),
        **{f"worksite_{part}": F.col(f"site.{part}") for part in ("city", "state", "country")},
        "employer_fee_usd": to_usd(F.col("employer_fee"), rate),
        "award_usd": to_usd(F.col("award"), rate),
        "salary_usd": to_usd(F.col("salary"), rate),
        "platform_net_usd": to_usd(F.col("platform_net"), rate),
        "recruiter_net_usd": to_usd(F.col("recruiter_net"), rate),
        "employer_net_usd": to_usd(F.col("employer_net"), rate),
        "revmod_flag": F.when(F.col("revmod_total") > 0, F.lit("TRUE")).otherwise(F.lit("")),
    })
    terms_by_contract = H.vendor_terms(rows, contract, ledger)
    return with_parts(df, "hire_id", terms_by_contract).select(HIRE_REPORT_COLUMNS)


def hire_report_enriched(report: DataFrame, hire: DataFrame, submission: DataFrame,
                         job_posting: DataFrame, person: DataFrame, company: DataFrame,
                         hire_message: DataFrame, message: DataFrame, conversion_rate: DataFrame,
                         posting_detail: DataFrame, submission_detail: DataFrame,
                         as_of: dt.date | str | None,
                         notify_company_ids: tuple[int, ...] = ()) -> DataFrame:
    """The hire report widened for reporting: the candidate's submission, the
    recruiter and their agency, the award answers, the first accepted award,
    cycle times, fiscal years and period buckets, where the job is, and the
    report fields (see :func:`report_fields`)."""
    rows = saved(H.hire_rows(hire, submission, job_posting))
    cycle = H.hire_cycle_times(rows, hire_message, message)
    periods = H.period_award_buckets(rows, conversion_rate, as_of).drop("award_usd")
    fiscal = H.fiscal_year_of_start(hire)
    first = A.first_accepted_award(hire_message, message).select(
        "submission_id", F.col("hire_message_id").alias("first_accepted_request_id"),
        F.col("request_date").alias("first_accepted_request_date"),
        F.col("accepted_date").alias("first_accepted_date"))
    postings = job_posting.select("job_posting_id", "posting_number", F.col("title").alias("posting_title")).join(
        posting_detail.select("job_posting_id", "years_experience"), "job_posting_id", "left")
    people = drop_copies(submission.select(
        "submission_id", F.col("creation_date").alias("submission_date"), "submission_status", "candidate_id",
        F.col("name").alias("candidate_name"), F.col("title").alias("candidate_title")), "submission_id")
    recruiters = person.select(
        F.col("person_id").alias("recruiter_person_id"), F.concat_ws(" ", "first_name", "last_name").alias("recruiter_name"),
        F.lower(F.trim("email_address")).alias("recruiter_email"), "company_id").join(
        company.select("company_id", F.col("name").alias("agency_name")), "company_id", "left").drop("company_id")
    answers = D.award_answers_pivot(submission_detail).withColumnsRenamed(
        {name: f"{name}_answer" for name in D.PIVOTED_QUESTIONS.values()})
    names = company.select(F.col("company_id").alias("posting_company_id"),
                           F.col("name").alias("company_name"))
    enriched = with_parts(report, "hire_id", cycle, fiscal, periods, D.hire_geography(rows, posting_detail))
    enriched = with_parts(enriched, "submission_id", first, people, answers)
    enriched = with_parts(enriched, "recruiter_person_id", recruiters)
    enriched = with_parts(enriched, "job_posting_id", postings)
    enriched = with_parts(enriched, "posting_company_id", names)
    return enriched.withColumns(report_fields(as_of, notify_company_ids)).select(ENRICHED_COLUMNS)


ENRICHED_COLUMNS = HIRE_REPORT_COLUMNS + [
    "first_accepted_request_id", "first_accepted_request_date", "first_accepted_date",
    "time_to_inbox", "time_to_fill_on_award", "time_to_start", "time_to_fill_on_start",
    "time_to_offer_accepted", "fiscal_year_apr", "fiscal_year_jun", "in_range_apr",
    "in_range_jun", "award_current_fy_apr", "award_prior_fy_apr", "award_current_fy_jun",
    "award_prior_fy_jun", "award_current_year", "award_prior_year", "posting_number",
    "company_name", "take_rate", "company_label", "overdue_pending", "client_notification",
    "experience_order", "filter_hire_date", "filter_company", "submission_date", "submission_status",
    "candidate_id", "candidate_name", "candidate_title", "recruiter_name", "recruiter_email",
    "agency_name", *[f"{name}_answer" for name in D.PIVOTED_QUESTIONS.values()], "posting_title",
    "years_experience", "hire_international", "location_country",
]


def report_fields(as_of: dt.date | str | None, notify_company_ids: tuple[int, ...] = ()) -> dict:
    """Take rate (USD platform net over the local award, NULL for a zero
    award), company label ``name (posting number)``, a flag for hires whose
    award was never accepted and whose start has passed, a flag for hires
    of listed employers whose award is final, the place of the posting's
    experience band among all bands, and the start date and company once more
    for the dashboard's filters."""
    notify = (F.col("posting_company_id").isin(list(notify_company_ids))
              if notify_company_ids else F.lit(False))
    return {
        "take_rate": F.try_divide(F.col("platform_net_usd"), F.col("award")).cast("double"),
        "company_label": F.concat(F.col("company_name"), F.lit(" ("),
                                  F.col("posting_number").cast("string"), F.lit(")")),
        "overdue_pending": (F.col("first_accepted_date").isNull()
                            & (F.col("hire_date") < run_midnight(as_of))).cast("int"),
        "client_notification": F.coalesce(notify & (F.col("award_status") == "F"), F.lit(False)).cast("int"),
        "experience_order": rank_of("years_experience", EXPERIENCE_ORDER),
        "filter_hire_date": F.to_date("hire_date"),
        "filter_company": F.col("company_name"),
    }


HIRE_REPORT_FIELD_COLUMNS = ["hire_id", "payment_status", "take_rate", "company_label",
                             "overdue_pending", "client_notification", "experience_order",
                         "filter_hire_date", "filter_company"]


def employer_user_report(person: DataFrame, company: DataFrame, job_posting: DataFrame,
                         submission: DataFrame, hire: DataFrame, hire_message: DataFrame,
                         message: DataFrame, posting_detail: DataFrame, party_detail: DataFrame,
                         classification: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """The employer user dataset: each hiring manager's profile with their
    company's posting span, their posting measures, intake and competition
    percentages and the county of their address. Users without postings keep
    NULL measures."""
    users = P.employer_user_profile(person, company, party_detail, as_of)
    span = E.employer_posting_span(company, job_posting).select(
        "company_id", F.col("first_post_at").alias("company_first_post_at"),
        F.col("last_post_at").alias("company_last_post_at"))
    kpis = E.user_posting_kpis(job_posting, submission, person, hire, hire_message, message,
                               posting_detail, as_of)
    metrics = E.user_engagement_metrics(kpis, person, as_of)
    user_key = F.col("hiring_manager_person_id").alias("employer_user_id")
    counties = D.postal_county_enrichment(users.select(F.col("employer_user_id").alias("person_id")),
                                          party_detail, classification)
    return (users.join(span, "company_id", "left")
            .join(kpis.select(user_key, *[c for c in kpis.columns if c != "hiring_manager_person_id"]),
                  "employer_user_id", "left")
            .join(metrics.select(user_key, "intake_pct", "competition_pct", "days_till_drop",
                                 "user_source"), "employer_user_id", "left")
            .join(counties.withColumnRenamed("person_id", "employer_user_id"), "employer_user_id", "left"))

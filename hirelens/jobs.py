"""Report entry points: each takes a session and the folder holding the
operational tables (one ``<table>.parquet`` per table) and returns the report
as a DataFrame. Rows that a report needs more than once are computed at once and
kept in the shared checkpoint folder; all else runs when the caller writes or
collects the result.

Date-dependent reports take ``as_of``, the run date. When it is not given they
use the session setting ``hirelens.as_of`` if present, else today's date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hirelens.functions.scalars import resolve_as_of
from hirelens.operators.rows import saved
from hirelens.plans import (
    accounts, agencies, awards, details, employers, funnel, hires, intake, ledger, outlook, postings,
    profiles, reports,
)
from hirelens.session import checkpoint_root
from hirelens.sources.catalog import Tables
from hirelens.sources.tables import replace_table
from hirelens.streaming import incremental

AsOf = dt.date | str | None


# Hiring funnel ---------------------------------------------------------------

def submission_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per posting: submission time span and counts by current status."""
    return funnel.submission_counts(Tables(spark, root).submission)


def interview_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per posting: interviewed submissions and interview history rows."""
    t = Tables(spark, root)
    return funnel.interview_funnel(t.submission, t.submission_status_history)


def furthest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per posting: furthest reportable stage ever reached, and when."""
    t = Tables(spark, root)
    return funnel.furthest_status(t.submission, t.submission_status_history)


def current_furthest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per posting: furthest stage an active submission holds now, and since when."""
    t = Tables(spark, root)
    return funnel.current_furthest_status(t.submission, t.submission_status_history)


def posting_submission_summary(spark: SparkSession, root: str) -> DataFrame:
    """The hiring funnel, one row per posting with submissions."""
    t = Tables(spark, root)
    return funnel.posting_submission_summary(t.submission, t.submission_status_history)


def employer_funnel_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per employer company: postings, submissions, interviewed and hired submissions."""
    t = Tables(spark, root)
    return funnel.employer_funnel_rollup(t.job_posting, t.submission, t.submission_status_history)


def approx_distinct_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per employer company: estimated distinct candidates submitted."""
    t = Tables(spark, root)
    return funnel.approx_distinct_candidates(t.job_posting, t.submission)


# Award requests ----------------------------------------------------------------

def _award_rows(t: Tables) -> DataFrame:
    return awards.award_rows(t.hire_message, t.message, t.submission, t.job_posting, t.person)


def _award_fx(t: Tables, as_of: AsOf) -> DataFrame:
    requests = awards.award_requests(t.hire_message, t.message, t.submission, t.job_posting)
    return awards.award_fx(requests, t.conversion_rate, as_of)


def award_reply_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each award request with each direct reply, Pending when unanswered."""
    t = Tables(spark, root)
    return awards.award_reply_pairs(t.hire_message, t.message)


def first_accepted_award(spark: SparkSession, root: str) -> DataFrame:
    """Per submission, its earliest accepted award request."""
    t = Tables(spark, root)
    return awards.first_accepted_award(t.hire_message, t.message)


def award_acceptance_by_employer(spark: SparkSession, root: str) -> DataFrame:
    """Per employer company: award requests accepted, only declined and pending."""
    t = Tables(spark, root)
    return awards.award_acceptance_by_employer(t.hire_message, t.message, t.submission,
                                               t.job_posting)


def symmetric_contract_match(spark: SparkSession, root: str) -> DataFrame:
    """Each award row with every contract in force between its two sides."""
    t = Tables(spark, root)
    return awards.symmetric_contract_match(_award_rows(t), t.contract)


def commission_rate(spark: SparkSession, root: str,
                    standard: Decimal = awards.STANDARD_COMMISSION,
                    retained: Decimal = awards.RETAINED_COMMISSION) -> DataFrame:
    """The platform commission fraction of each award row and matching contract."""
    t = Tables(spark, root)
    matched = awards.contract_matches(_award_rows(t), t.contract)
    return awards.commission_rate(matched, standard, retained)


def retainer_paid(spark: SparkSession, root: str) -> DataFrame:
    """Retainer already paid on each award row's retained posting."""
    t = Tables(spark, root)
    return awards.retainer_paid(_award_rows(t), t.company, t.ledger_entry)


def placement_type(spark: SparkSession, root: str) -> DataFrame:
    """Placement label of each award row, contract and placement transaction type."""
    t = Tables(spark, root)
    matched = awards.contract_matches(_award_rows(t), t.contract)
    return awards.placement_types(matched, t.ledger_entry).select(
        "hire_message_id", "contract_id", "transaction_id", "transaction_type_id", "placement_type")


def rate_asof_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Latest USD rate of each request's currency at the request time."""
    t = Tables(spark, root)
    return awards.rate_asof_lookup(t.hire_message, t.message, t.conversion_rate)


def hire_fx_conversion(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Each award request's salary in US dollars at the rate the award rules choose."""
    t = Tables(spark, root)
    return awards.hire_fx_conversion(_award_fx(t, resolve_as_of(spark, as_of)))


def fx_reported_rate(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The conversion date and rounded rate shown on the award report."""
    t = Tables(spark, root)
    as_of = resolve_as_of(spark, as_of)
    return awards.fx_reported_rate(_award_fx(t, as_of), as_of)


def award_fee(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Each award request's fee, type, display percentage and US-dollar value."""
    t = Tables(spark, root)
    return awards.award_fee(_award_fx(t, resolve_as_of(spark, as_of)))


def award_net_split(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Platform, employer and recruiter nets of each award, local and USD."""
    t = Tables(spark, root)
    return awards.award_net_split(saved(_award_rows(t)), t.contract, t.company, t.ledger_entry,
                                  t.message, t.conversion_rate, resolve_as_of(spark, as_of))


# Hires and payments ----------------------------------------------------------------

def _hire_rows(t: Tables, parties: bool = False) -> DataFrame:
    rows = hires.hire_rows(t.hire, t.submission, t.job_posting)
    return hires.with_parties(rows, t.person) if parties else rows


def contract_interval_match(spark: SparkSession, root: str) -> DataFrame:
    """Each hire with the preferred-vendor contracts in force at its start date."""
    t = Tables(spark, root)
    return hires.contract_interval_match(_hire_rows(t, parties=True), t.contract)


def vendor_terms(spark: SparkSession, root: str) -> DataFrame:
    """Contract terms and vendor type of each hire."""
    t = Tables(spark, root)
    return hires.vendor_terms(saved(_hire_rows(t, parties=True)), t.contract, t.ledger_entry)


def payment_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """On-time date, due date and payment-term status of each hire payment record."""
    t = Tables(spark, root)
    return hires.payment_timeliness(_hire_rows(t), t.person, t.company, t.payment)


def adjusted_payment_status(spark: SparkSession, root: str) -> DataFrame:
    """Payment status of each hire payment record against the hire's creation time."""
    t = Tables(spark, root)
    return hires.adjusted_payment_status(t.hire, t.payment)


def hire_payment_table(spark: SparkSession, root: str) -> DataFrame:
    """The nightly hire payment table with both payment statuses."""
    t = Tables(spark, root)
    return hires.hire_payment_table(_hire_rows(t), t.person, t.company, t.payment, t.ledger_entry)


def payment_late_rate_by_employer(spark: SparkSession, root: str) -> DataFrame:
    """Per employer and start year: paid hire records and how many were late."""
    t = Tables(spark, root)
    return hires.payment_late_rate_by_employer(_hire_rows(t), t.person, t.company, t.payment)


def hire_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Days from posting creation to each hiring milestone."""
    t = Tables(spark, root)
    return hires.hire_cycle_times(_hire_rows(t), t.hire_message, t.message)


def fiscal_year_of_start(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal year of each start date, for April and June years."""
    return hires.fiscal_year_of_start(Tables(spark, root).hire)


def period_award_buckets(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Each hire's USD award in fiscal and calendar year buckets around the run date."""
    t = Tables(spark, root)
    return hires.period_award_buckets(_hire_rows(t), t.conversion_rate, resolve_as_of(spark, as_of))


def hire_ledger_nets(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Nets of each hire's latest placement transaction, local and USD."""
    t = Tables(spark, root)
    return hires.hire_ledger_nets(_hire_rows(t), t.ledger_entry, t.company, t.conversion_rate,
                                  resolve_as_of(spark, as_of))


def approx_time_to_hire_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per employer: approximate median and 90th percentile of days to start."""
    return hires.approx_time_to_hire_quantiles(_hire_rows(Tables(spark, root)))


# Ledger ------------------------------------------------------------------------------

def latest_placement_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Per submission, its latest placement transaction."""
    return ledger.latest_placement_transaction(Tables(spark, root).ledger_entry)


def employer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Net employer spend per submission from the ledger."""
    t = Tables(spark, root)
    return ledger.employer_spend(t.ledger_entry, t.company)


def revenue_modified_flag(spark: SparkSession, root: str) -> DataFrame:
    """Hires whose submission's transactions carry a positive revenue modification."""
    t = Tables(spark, root)
    return ledger.revenue_modified_flag(t.hire, t.ledger_entry)


# Employers and postings --------------------------------------------------------------

def employer_posting_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last live posting time of every employer company."""
    t = Tables(spark, root)
    return employers.employer_posting_span(t.company, t.job_posting)


def posting_quarter_counts(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per hiring manager: postings created in each quarter of the run date's year."""
    t = Tables(spark, root)
    return employers.posting_quarter_counts(t.job_posting, resolve_as_of(spark, as_of))


def email_suppression(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Days since last login and email-suppression indicators per user."""
    t = Tables(spark, root)
    return employers.email_suppression(t.person, resolve_as_of(spark, as_of))


def user_posting_kpis(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Posting measures per employer user."""
    t = Tables(spark, root)
    return employers.user_posting_kpis(t.job_posting, t.submission, t.person, t.hire,
                                       t.hire_message, t.message, t.posting_detail,
                                       resolve_as_of(spark, as_of))


def user_engagement_metrics(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Intake and competition percentages, days till drop and user source."""
    t = Tables(spark, root)
    as_of = resolve_as_of(spark, as_of)
    kpis = employers.user_posting_kpis(t.job_posting, t.submission, t.person, t.hire,
                                       t.hire_message, t.message, t.posting_detail, as_of)
    return employers.user_engagement_metrics(kpis, t.person, as_of)


def posting_usd_report(spark: SparkSession, root: str) -> DataFrame:
    """Postings and their hires with fee and salary range in US dollars."""
    t = Tables(spark, root)
    return postings.posting_usd_report(t.job_posting, t.company, t.submission, t.hire,
                                       t.conversion_rate)


def raw_intake_validation(spark: SparkSession, root: str) -> DataFrame:
    """Row, repeat and key-conflict counts of every raw table, read with its schema."""
    return intake.raw_intake_validation(spark, root)


# Wide stored reports -------------------------------------------------------------------

def award_report(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The award report, one row per request, contract, placement type and reply."""
    t = Tables(spark, root)
    return reports.award_report(saved(_award_rows(t)), t.contract, t.company, t.ledger_entry, t.message,
                                t.conversion_rate, t.submission_detail, resolve_as_of(spark, as_of))


def _hire_report(t: Tables, as_of: AsOf) -> DataFrame:
    return reports.hire_report(t.hire, t.submission, t.job_posting, t.person, t.company,
                               t.payment, t.hire_message, t.message, t.ledger_entry, t.contract,
                               t.conversion_rate, t.party_detail, as_of)


def hire_report(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The nightly hire report: paid, accepted, placed hires with terms and nets."""
    return _hire_report(Tables(spark, root, shuffled=True), resolve_as_of(spark, as_of))


def hire_report_enriched(spark: SparkSession, root: str, as_of: AsOf = None,
                         notify: tuple[int, ...] | None = None) -> DataFrame:
    """The hire report widened with people, answers, awards, cycle times and fiscal periods.

    ``notify`` names employers who are told about final awards; without it they are the
    comma-separated ids in the session setting ``hirelens.notify_company_ids``, if there is one.
    """
    if notify is None:
        notify = tuple(map(int, filter(None, spark.conf.get("hirelens.notify_company_ids", "").split(","))))
    t = Tables(spark, root, shuffled=True)
    as_of = resolve_as_of(spark, as_of)
    return reports.hire_report_enriched(_hire_report(t, as_of), t.hire, t.submission, t.job_posting,
                                        t.person, t.company, t.hire_message, t.message, t.conversion_rate,
                                        t.posting_detail, t.submission_detail, as_of, notify)


def hire_report_fields(spark: SparkSession, root: str, as_of: AsOf = None,
                       notify: tuple[int, ...] | None = None) -> DataFrame:
    """Take rate, labels, flags and filters of each hire report row (see :func:`hire_report_enriched`)."""
    return hire_report_enriched(spark, root, as_of, notify).select(reports.HIRE_REPORT_FIELD_COLUMNS)


# Streams ---------------------------------------------------------------------------------

def funnel_stream(spark: SparkSession, root: str) -> DataFrame:
    """The interview funnel kept current from the status history stream."""
    return incremental.funnel_stream(spark, root)


def ledger_net_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ledger balances per company and chart type kept current from journal lines."""
    return incremental.ledger_net_stream(spark, root)


# Profiles ----------------------------------------------------------------------------------

def master_employer(spark: SparkSession, root: str) -> DataFrame:
    """Each company's master user and referral code, by the lowest-person fallbacks."""
    t = Tables(spark, root)
    return profiles.master_employer(t.company, t.person)


def employer_company_profile(spark: SparkSession, root: str) -> DataFrame:
    """Employer companies with settings, term, master user, referral code and allowed countries."""
    t = Tables(spark, root)
    return profiles.employer_company_profile(t.company, t.person,
                                             countries=details.allowed_countries(t.party_detail))


def recruiter_profile(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Recruiter profiles: name, email, status flags, agency and login recency."""
    t = Tables(spark, root)
    return profiles.recruiter_profile(t.person, t.company, t.party_detail, resolve_as_of(spark, as_of))


def employer_user_profile(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Hiring-manager profiles: name, email, status flags, company and login recency."""
    t = Tables(spark, root)
    return profiles.employer_user_profile(t.person, t.company, t.party_detail, resolve_as_of(spark, as_of))


def employer_user_report(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The employer user dataset: profiles with company posting span, posting
    measures and engagement percentages."""
    t = Tables(spark, root)
    return reports.employer_user_report(t.person, t.company, t.job_posting, t.submission, t.hire,
                                        t.hire_message, t.message, t.posting_detail, t.party_detail,
                                        t.classification, resolve_as_of(spark, as_of))


# Award answers, places and people ------------------------------------------------------------

def award_answers_list(spark: SparkSession, root: str) -> DataFrame:
    """Per submission and employer: required and optional award answers as ordered texts."""
    t = Tables(spark, root)
    return details.award_answers_list(
        t.submission_detail, details.hiring_companies(t.submission, t.job_posting, t.person))


def award_answers_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per submission: the answers on hiring manager, internal job id and purchase order."""
    return details.award_answers_pivot(Tables(spark, root).submission_detail)


def company_address_report(spark: SparkSession, root: str) -> DataFrame:
    """Every company address with a known type."""
    t = Tables(spark, root)
    return details.company_address_report(t.party_detail, t.company)


def postal_county_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Employer users with the county of their newest primary address."""
    t = Tables(spark, root)
    users = t.person.join(t.company.where("company_type_code = 'E'").select("company_id"), "company_id", "left_semi")
    return details.postal_county_enrichment(users.select("person_id", "company_id"), t.party_detail, t.classification)


def referral_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per referred recruiter: the referral code, the referrer and the referring employer."""
    t = Tables(spark, root)
    return details.referral_attribution(t.party_detail, t.person, t.company)


def allowed_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per company: the country groups and countries in which it may post."""
    return details.allowed_countries(Tables(spark, root).party_detail)


def posting_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """Per hiring manager: whether direct, retained and contingent postings are allowed."""
    t = Tables(spark, root)
    return details.posting_entitlements(t.person, t.company, t.party_detail)


def last_business_review(spark: SparkSession, root: str) -> DataFrame:
    """Per CRM company: the start of its latest business review."""
    return details.last_business_review(Tables(spark, root).party_detail)


def crm_company_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Employers with their CRM company's last review, type and lifecycle stage."""
    return details.crm_company_enrichment(Tables(spark, root).party_detail)


def staffing_assignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Contract staffing assignments with rates and employer of record, in the order of their ids."""
    t = Tables(spark, root)
    return details.staffing_assignment_report(t.submission_detail, t.company)


def contractor_assignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Contract staffing assignments under their display labels."""
    t = Tables(spark, root)
    return details.contractor_assignment_report(t.submission_detail, t.company)


def hire_geography(spark: SparkSession, root: str) -> DataFrame:
    """Per hire: US or International, and the country of the posting's location."""
    t = Tables(spark, root, shuffled=True)
    return details.hire_geography(_hire_rows(t), t.posting_detail)


def industry_tree_report(spark: SparkSession, root: str) -> DataFrame:
    """Industries with their top and their own display name."""
    return details.taxonomy_tree(Tables(spark, root).classification, "industry")


def job_category_tree_report(spark: SparkSession, root: str) -> DataFrame:
    """Job categories with their top and their own display name."""
    return details.taxonomy_tree(Tables(spark, root).classification, "job_category")


# Accounts ------------------------------------------------------------------------------------

def account_tree_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per account of one or more companies: companies, postings, hires and employer spend."""
    t = Tables(spark, root)
    return accounts.account_tree_rollup(t.company, t.job_posting, t.submission, t.hire, t.ledger_entry)


def status_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per employer company and status: how long submissions stay in it."""
    t = Tables(spark, root)
    return accounts.status_durations(t.submission_status_history, t.submission, t.job_posting)


def hire_fee_reconciliation(spark: SparkSession, root: str, differences: str | None = None) -> DataFrame:
    """Each hire's fee beside the employer fee in the ledger.

    What doesn't agree is also written as a table of its own, a new version under the folder
    ``differences``, by default ``fee_differences`` in the shared checkpoint folder.
    """
    t = Tables(spark, root)
    compared = saved(accounts.hire_fee_reconciliation(t.hire, t.ledger_entry, t.company))
    replace_table(compared.where("outcome != 'Matched'"), differences or f"{checkpoint_root(spark)}/fee_differences")
    return compared


def receivables_aging(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per employer company and currency: unpaid hire fees by how long they are overdue."""
    t = Tables(spark, root)
    return accounts.receivables_aging(_hire_rows(t), t.person, t.company, t.payment, resolve_as_of(spark, as_of))


def duplicate_candidate_claims(spark: SparkSession, root: str) -> DataFrame:
    """Candidates submitted to one posting by several agencies, and who was first."""
    t = Tables(spark, root)
    return accounts.duplicate_candidate_claims(t.submission, t.person)


def hires_missing_from_report(spark: SparkSession, root: str) -> DataFrame:
    """Hires that the hire report leaves out, with every reason."""
    t = Tables(spark, root)
    return reports.hires_missing_from_report(t.hire, t.submission, t.job_posting, t.person, t.company,
                                             t.payment, t.hire_message, t.message, t.ledger_entry)


# Agencies and outlook ------------------------------------------------------------------------

def agency_scorecard(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per agency: submissions, interviews and hires against an average agency, and earnings."""
    t = Tables(spark, root)
    nets = hires.hire_ledger_nets(_hire_rows(t), t.ledger_entry, t.company, t.conversion_rate,
                                  resolve_as_of(spark, as_of))
    return agencies.agency_scorecard(t.submission, t.submission_status_history, t.person, t.company, t.hire, nets)


def agency_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per agency, currency and month: opening balance, earnings, deductions and closing balance."""
    t = Tables(spark, root)
    return agencies.agency_monthly_statement(t.ledger_entry, t.company, t.hire)


def candidate_identity(spark: SparkSession, root: str) -> DataFrame:
    """Candidate records that belong to one person, linked by email address."""
    t = Tables(spark, root)
    return agencies.candidate_identity(t.submission, t.person)


def stage_backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per employer company and month: submissions standing in each active status at its end."""
    t = Tables(spark, root)
    return outlook.stage_backlog_by_month(t.submission_status_history, t.submission, t.job_posting)


def expected_hires(spark: SparkSession, root: str) -> DataFrame:
    """Per employer company: open submissions and the hires to expect from them."""
    t = Tables(spark, root)
    return outlook.expected_hires(t.submission, t.submission_status_history, t.job_posting)

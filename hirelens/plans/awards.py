"""Award requests: replies, contracts in force, commission, currency, fees,
retainers, placement types and the fee split.

An award request is a ``hire_message`` row; its request message (by
``message_id``) gives the request time, and replies are messages whose
``parent_message_id`` is that message. "Award rows" are the requests whose
submission, posting and recruiter exist, leaving out contract-staffing
postings and postings without a workflow handler; each has one row, keyed by
``hire_message_id``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators.rows import drop_copies
from hirelens.functions.scalars import days_between, is_y, run_midnight
from hirelens.operators.joins import party_interval_matches
from hirelens.plans import ledger as L
from hirelens.plans.codes import (
    CONTRACT_HANDLERS, EMPLOYER_LOOKUPS, NOT_PROCESSED_LABEL, PLACEMENT_LABELS,
    PLATFORM_REVENUE_LOOKUP, QUICK_DRAW_FULL_BEFORE, QUICK_DRAW_FULL_SUBMITTED_AFTER,
    QUICK_DRAW_REDUCED_FROM, QUICK_DRAW_REDUCED_UNTIL, RETAINER_TYPE, SPLIT_HANDLER,
    STANDARD_PLACEMENT, UNKNOWN_PLACEMENT_LABEL,
)
from hirelens.plans.currency import (
    award_probe_time, posted_at, to_usd, usd_intervals, with_usd_rate,
)

HMID = "hire_message_id"
SID = "submission_id"
PID = "job_posting_id"
FRAC = T.DecimalType(5, 4)
SUM_MONEY = T.DecimalType(28, 2)

#: Platform commission fractions used when no contract overrides them:
#: the standard placement cost and the retained placement cost.
STANDARD_COMMISSION = Decimal("0.2000")
RETAINED_COMMISSION = Decimal("0.2500")


# Rows -------------------------------------------------------------------------

def award_requests(hire_message: DataFrame, message: DataFrame, submission: DataFrame,
                   job_posting: DataFrame) -> DataFrame:
    """Award requests whose request message, submission and posting exist,
    with the request, submission and posting attributes the award rules use."""
    req = message.select("message_id", F.col("creation_date").alias("request_date"))
    subs = drop_copies(submission.select(SID, PID, "recruiter_person_id",
                                         F.col("creation_date").alias("sub_created")), SID)
    post = job_posting.select(
        PID, F.col("company_id").alias("posting_company_id"), "hiring_manager_person_id",
        F.col("workflow_handler_name").alias("handler"), "retained_flag", "flat_fee_flag",
        "bounty", F.col("currency_code").alias("posting_currency"),
        F.col("creation_date").alias("posting_created"), "posting_effective_date")
    return (hire_message.join(req, "message_id").join(subs, SID).join(post, PID)
            .withColumn("posted_at", posted_at(F.col("posting_effective_date"),
                                               F.col("posting_created"))))


def award_rows(hire_message: DataFrame, message: DataFrame, submission: DataFrame,
               job_posting: DataFrame, person: DataFrame) -> DataFrame:
    """Award requests on non-contract postings with a handler, with the
    recruiter's company and activation time."""
    recruiters = person.select(
        F.col("person_id").alias("recruiter_person_id"),
        F.col("company_id").alias("recruiter_company_id"),
        F.col("initial_activation_date").alias("recruiter_activation"))
    rows = award_requests(hire_message, message, submission, job_posting)
    rows = rows.where(F.col("handler").isNotNull()
                      & ~F.col("handler").isin(list(CONTRACT_HANDLERS)))
    return rows.join(recruiters, "recruiter_person_id")


def replies(message: DataFrame) -> DataFrame:
    """Messages that answer another message, keyed by the request they answer."""
    return message.where(F.col("parent_message_id").isNotNull()).select(
        F.col("parent_message_id").alias("request_message_id"),
        F.col("message_id").alias("reply_message_id"),
        F.col("creation_date").alias("reply_date"),
        F.col("hire_response_type_code").alias("response_code"))


def award_reply_pairs(hire_message: DataFrame, message: DataFrame) -> DataFrame:
    """Each award request with each direct reply; an unanswered request gives
    one row with no reply. The response defaults to Pending."""
    hm = hire_message.select(HMID, F.col("message_id").alias("request_message_id"))
    return (hm.join(replies(message), "request_message_id", "left")
            .select(HMID, "reply_message_id", "reply_date", "response_code",
                    F.coalesce(F.col("response_code"), F.lit("Pending")).alias("award_response")))


def first_accepted_award(hire_message: DataFrame, message: DataFrame) -> DataFrame:
    """Per submission, the earliest award request that was accepted (a reply
    coded ``'A'``), ties to the lowest request id, with its earliest acceptance."""
    accepted = (replies(message).where(F.col("response_code") == "A")
                .groupBy("request_message_id").agg(F.min("reply_date").alias("accepted_date")))
    req = message.select(F.col("message_id").alias("request_message_id"),
                         F.col("creation_date").alias("request_date"))
    hm = hire_message.select(HMID, SID, F.col("message_id").alias("request_message_id"))
    cand = hm.join(accepted, "request_message_id").join(req, "request_message_id", "left")
    first = F.min(F.struct(F.col("request_date").isNull().alias("no_date"),
                           F.col("request_date"), F.col(HMID), F.col("accepted_date")))
    return cand.groupBy(SID).agg(first.alias("f")).select(
        SID, F.col("f." + HMID).alias(HMID), F.col("f.request_date").alias("request_date"),
        F.col("f.accepted_date").alias("accepted_date"))


def award_acceptance_by_employer(hire_message: DataFrame, message: DataFrame,
                                 submission: DataFrame, job_posting: DataFrame) -> DataFrame:
    """Per employer company: award requests, and how many were accepted, only
    declined, or are still waiting for a coded reply."""
    code = F.col("response_code")
    outcome = (replies(message).groupBy("request_message_id").agg(
        F.bool_or(code == "A").alias("has_a"), F.bool_or(code == "D").alias("has_d"),
        F.bool_or(code.isNotNull()).alias("has_code")))
    subs = drop_copies(submission.select(SID, PID), SID)
    post = job_posting.select(PID, "company_id")
    reqs = (hire_message.select(HMID, SID, F.col("message_id").alias("request_message_id"))
            .join(subs, SID).join(outcome, "request_message_id", "left"))
    a = F.coalesce(F.col("has_a"), F.lit(False))
    d = F.coalesce(F.col("has_d"), F.lit(False))
    coded = F.coalesce(F.col("has_code"), F.lit(False))
    # Reduce per posting before the posting's company is attached, so a hot
    # posting reaches that join as one row.
    per_posting = reqs.groupBy(PID).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(a).alias("accepted"),
        F.count_if(d & ~a).alias("declined_only"),
        F.count_if(~coded).alias("pending"),
    )
    return per_posting.join(post, PID).groupBy("company_id").agg(
        *[F.sum(c).alias(c) for c in ("requests", "accepted", "declined_only", "pending")])


# Contracts and commission -------------------------------------------------------

def contract_matches(rows: DataFrame, contract: DataFrame) -> DataFrame:
    """Award rows with every contract in force at submission time between the
    employer side (posting company or hiring manager) and the recruiter side
    (recruiter or their company), either way round. Rows without a contract
    appear once with NULL contract columns."""
    matches = party_interval_matches(
        rows, HMID, "sub_created",
        ["posting_company_id", "hiring_manager_person_id"],
        ["recruiter_person_id", "recruiter_company_id"],
        contract, symmetric=True, keep=("contract_id", "start_date", "commission_override"))
    matches = matches.withColumnsRenamed({"start_date": "contract_start",
                                          "commission_override": "contract_override"})
    return rows.join(matches, HMID, "left")


def symmetric_contract_match(rows: DataFrame, contract: DataFrame) -> DataFrame:
    return contract_matches(rows, contract).select(HMID, "contract_id")


def commission_column(standard: Decimal = STANDARD_COMMISSION,
                      retained: Decimal = RETAINED_COMMISSION) -> Column:
    """The commission fraction of a matched row: a contract's override when the
    contract started strictly before the submission, else the base rate."""
    base = F.when(is_y("retained_flag"), F.lit(retained).cast(FRAC)).otherwise(
        F.lit(standard).cast(FRAC))
    use_override = (F.col("contract_id").isNotNull() & F.col("contract_override").isNotNull()
                    & (F.col("contract_start") < F.col("sub_created")))
    return F.when(use_override, F.col("contract_override").cast(FRAC)).otherwise(base)


def commission_rate(matched: DataFrame, standard: Decimal = STANDARD_COMMISSION,
                    retained: Decimal = RETAINED_COMMISSION) -> DataFrame:
    return matched.select(HMID, "contract_id",
                          commission_column(standard, retained).alias("commission"))


# Retainers ------------------------------------------------------------------------

def retainer_sums(ledger: DataFrame) -> DataFrame:
    """Retainer lines (type 35) reduced per posting and account company: all
    lines, lines off the platform revenue lookup, and lines on the employer
    lookups. Empty sums are NULL."""
    lines = (ledger.where((F.col("transaction_type_id") == RETAINER_TYPE)
                          & F.col(PID).isNotNull())
             .select(PID, "entry_id", "account_company_id", "chart_lookup_id", "amount"))
    lookup = F.col("chart_lookup_id")
    return (L.distinct_lines(lines, PID).groupBy(PID, "account_company_id").agg(
        F.sum("amount").alias("all_lines"),
        F.sum(F.when(lookup != PLATFORM_REVENUE_LOOKUP, F.col("amount"))).alias("not_revenue"),
        F.sum(F.when(lookup.isin(list(EMPLOYER_LOOKUPS)), F.col("amount"))).alias("employer_lookups"),
    ))


def with_retainers(rows: DataFrame, company: DataFrame, sums: DataFrame) -> DataFrame:
    """Add ``retainer_company`` and ``retainer_recruiter`` to award rows.

    Zero unless the posting is retained; then the retainer lines of the
    posting's company (or, when the employer grosses up, of the recruiter's
    company), NULL when there are none. The company is a computed join key,
    so this is one equi-join with the per-posting sums.
    """
    gross_up = company.select(F.col("company_id").alias("posting_company_id"),
                              is_y("retained_gross_up_flag").alias("gross_up"))
    keyed = (rows.join(gross_up, "posting_company_id", "left")
             .withColumn("gross_up", F.coalesce(F.col("gross_up"), F.lit(False)))
             .withColumn("_retainer_company_id",
                         F.when(F.col("gross_up"), F.col("recruiter_company_id"))
                         .otherwise(F.col("posting_company_id"))))
    sums = sums.withColumnRenamed("account_company_id", "_retainer_company_id")
    joined = keyed.join(sums, [PID, "_retainer_company_id"], "left")
    zero = F.lit(0).cast(SUM_MONEY)
    retained = is_y("retained_flag")
    company_part = F.when(F.col("gross_up"), F.col("all_lines")).otherwise(F.col("not_revenue"))
    recruiter_part = F.when(F.col("gross_up"), F.col("all_lines")).otherwise(F.col("employer_lookups"))
    return joined.withColumns({
        "retainer_company": F.when(retained, company_part).otherwise(zero).cast(SUM_MONEY),
        "retainer_recruiter": F.when(retained, recruiter_part).otherwise(zero).cast(SUM_MONEY),
    }).drop("_retainer_company_id", "all_lines", "not_revenue", "employer_lookups")


def retainer_paid(rows: DataFrame, company: DataFrame, ledger: DataFrame) -> DataFrame:
    """Retainer already paid on a retained posting, to deduct from the company
    and recruiter estimates of each award row."""
    base = rows.select(HMID, PID, "posting_company_id", "recruiter_company_id", "retained_flag")
    return with_retainers(base, company, retainer_sums(ledger)).select(
        HMID, "retainer_company", "retainer_recruiter")


# Placement type -------------------------------------------------------------------

def placement_label(ttype: Column, days: Column, activation: Column, submitted: Column,
                    contract_started_before: Column) -> Column:
    """Placement label from the transaction type, the recruiter's tenure in
    days at submission, their activation time and a contract in force.

    Standard placements by recruiters activated shortly before submitting
    count as quick draws under two programmes; a standard placement under a
    contract that started before the submission is a special contract.
    """
    std = ttype == STANDARD_PLACEMENT
    quick = days < 15
    full_qd = (std & quick & (activation < F.lit(QUICK_DRAW_FULL_BEFORE).cast("timestamp_ntz"))
               & (submitted > F.lit(QUICK_DRAW_FULL_SUBMITTED_AFTER).cast("timestamp_ntz")))
    reduced_qd = (std & quick
                  & (activation > F.lit(QUICK_DRAW_REDUCED_FROM).cast("timestamp_ntz"))
                  & (activation < F.lit(QUICK_DRAW_REDUCED_UNTIL).cast("timestamp_ntz")))
    special = std & contract_started_before & (days > 14)
    label = (F.when(full_qd, F.lit("100% Quick Draw"))
             .when(reduced_qd, F.lit("97% Quick Draw"))
             .when(special, F.lit("Special Contract")))
    for code, text in PLACEMENT_LABELS.items():
        label = label.when(ttype == code, F.lit(text))
    return label.when(ttype.isNull(), F.lit(NOT_PROCESSED_LABEL)).otherwise(
        F.lit(UNKNOWN_PLACEMENT_LABEL))


def placement_types(matched: DataFrame, ledger: DataFrame) -> DataFrame:
    """Contract-matched award rows repeated for each placement type among the
    submission's transactions (the latest transaction of each type), labelled."""
    by_type = L.latest_placement_by_type(ledger)
    rows = matched.join(by_type, SID, "left")
    days = days_between(F.col("recruiter_activation"), F.col("sub_created"))
    started_before = (F.col("contract_id").isNotNull()
                      & (F.col("contract_start") < F.col("sub_created")))
    return rows.withColumn("placement_type", placement_label(
        F.col("transaction_type_id"), days, F.col("recruiter_activation"),
        F.col("sub_created"), F.coalesce(started_before, F.lit(False))))


# Currency and fee -----------------------------------------------------------------

def award_fx(requests: DataFrame, conversion_rate: DataFrame,
             as_of: dt.date | str | None) -> DataFrame:
    """Award requests with the probe time, the applied USD rate and the date of
    the matched rate row."""
    probe = award_probe_time(F.col("hire_date"), F.col("request_date"), F.col("posted_at"), as_of)
    rows = requests.withColumn("probe_time", probe)
    return with_usd_rate(rows, "currency_code", "probe_time", usd_intervals(conversion_rate),
                         rate="usd_rate", matched_date="rate_date")


def hire_fx_conversion(fx: DataFrame) -> DataFrame:
    return fx.select(HMID, "probe_time", "usd_rate",
                     to_usd(F.col("salary"), F.col("usd_rate")).alias("salary_usd"))


def reported_rate_columns(as_of: dt.date | str | None) -> dict[str, Column]:
    """The conversion date and rounded rate shown to readers: for a USD
    posting the posting or start date and 1.00; otherwise the posting time
    for a USD request, else the matched rate's date, and the rate to cents.
    Reads the columns that :func:`award_fx` adds."""
    usd_posting = F.col("posting_currency").eqNullSafe("USD")
    future = F.col("hire_date") > run_midnight(as_of)
    date = (F.when(usd_posting, F.when(future, F.col("posting_created")).otherwise(F.col("hire_date")))
            .when(F.col("currency_code").eqNullSafe("USD"), F.col("posted_at"))
            .otherwise(F.col("rate_date")))
    rate = F.when(usd_posting, F.lit(1).cast(T.DecimalType(12, 2))).otherwise(
        F.round(F.col("usd_rate"), 2).cast(T.DecimalType(12, 2)))
    return {"reported_date": date, "reported_rate": rate}


def fx_reported_rate(fx: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    return fx.withColumns(reported_rate_columns(as_of)).select(HMID, "reported_date", "reported_rate")


FEE = T.DecimalType(24, 6)


def fee_columns() -> dict[str, Column]:
    flat = is_y("flat_fee_flag")
    pct = F.col("salary_percent_award")
    amount = F.when(flat, F.col("bounty").cast(FEE)).otherwise(
        (F.col("salary") * pct * F.lit(Decimal("0.01"))).cast(FEE))
    return {
        "fee_type": F.when(flat, F.lit("Fixed")).otherwise(F.lit("Percentage")),
        "percent_display": F.when(flat, F.lit("Fixed")).otherwise(
            pct.cast(T.DecimalType(5, 2)).cast("string")),
        "fee_amount": amount,
    }


def award_fee(fx: DataFrame) -> DataFrame:
    """Each request's fee: the flat bounty or a percentage of salary, its type,
    display percentage and US-dollar value."""
    rows = fx.withColumns(fee_columns())
    return rows.select(HMID, "fee_type", "percent_display", "fee_amount",
                       to_usd(F.col("fee_amount"), F.col("usd_rate")).alias("fee_usd"))


def rate_asof_lookup(hire_message: DataFrame, message: DataFrame,
                     conversion_rate: DataFrame) -> DataFrame:
    """For each request, the latest USD rate of its currency effective at the
    request time, and that rate's date."""
    req = message.select("message_id", F.col("creation_date").alias("request_date"))
    rows = (hire_message.select(HMID, "message_id", "currency_code").join(req, "message_id")
            .withColumn("rate_currency", F.upper(F.trim(F.col("currency_code")))))
    out = with_usd_rate(rows, "currency_code", "request_date", usd_intervals(conversion_rate),
                        rate="usd_rate", matched_date="matched_date", usd_is_one=False)
    return out.select(HMID, "rate_currency", "matched_date", "usd_rate")


# Fee split --------------------------------------------------------------------------

NET = T.DecimalType(20, 2)


def award_split_rows(rows: DataFrame, contract: DataFrame, company: DataFrame,
                     ledger: DataFrame, message: DataFrame, conversion_rate: DataFrame,
                     as_of: dt.date | str | None = None,
                     standard: Decimal = STANDARD_COMMISSION,
                     retained: Decimal = RETAINED_COMMISSION) -> DataFrame:
    """Award rows with fee, currency, contract, placement type, reply,
    retainer, commission and the three nets, local and USD.

    Rows are one per award request, matching contract, placement type of the
    submission and reply. A net is the posted amount of the row's transaction
    when the reply accepted the award, else an estimate from the fee less any
    retainer, times a factor: split postings pay fixed shares; retained
    postings that gross up add the commission on top for the employer; others
    take the commission from the recruiter. Estimates convert at the award
    rate; posted amounts are reported as posted.
    """
    matched = contract_matches(rows, contract)
    fx = award_fx(matched, conversion_rate, as_of).withColumns(fee_columns())
    typed = placement_types(fx, ledger)
    with_reply = typed.join(
        replies(message).select(F.col("request_message_id").alias("message_id"), "reply_message_id",
                                "reply_date", "response_code"), "message_id", "left")
    posted = L.award_transaction_nets(ledger, company)
    df = (with_retainers(with_reply, company, retainer_sums(ledger))
          .join(posted, "transaction_id", "left")
          .withColumn("commission", commission_column(standard, retained)))
    c = F.col("commission")
    split = F.col("handler") == SPLIT_HANDLER
    gross_retained = is_y("retained_flag") & F.coalesce(F.col("gross_up"), F.lit(False))
    one = F.lit(Decimal("1.0000"))
    factors = {
        "platform": F.when(split, F.lit(Decimal("0.1000"))).otherwise(c),
        "employer": F.when(split, F.lit(Decimal("1.0500"))).when(gross_retained, one + c).otherwise(one),
        "recruiter": F.when(split, F.lit(Decimal("0.9500"))).when(gross_retained, one).otherwise(one - c),
    }
    retainers = {"platform": "retainer_company", "employer": "retainer_company",
                 "recruiter": "retainer_recruiter"}
    accepted = F.col("response_code").eqNullSafe("A")
    rate = F.col("usd_rate").cast(T.DecimalType(12, 6))
    # Local estimates start from the exact fee, dollar ones from the fee in whole cents.
    exact_fee, fee = F.col("fee_amount"), F.col("fee_amount").cast(T.DecimalType(18, 2))
    cols = {"award_response": F.coalesce(F.col("response_code"), F.lit("Pending"))}
    base_type = T.DecimalType(20, 2)
    for side, factor in factors.items():
        post = F.when(accepted, F.col(f"posted_{side}_net"))
        factor4 = factor.cast(T.DecimalType(5, 4))
        # Narrowing the bases keeps each product within 38 digits, so the
        # estimate is exact until the final rounding to cents.
        estimate = (exact_fee - F.col(retainers[side])).cast(T.DecimalType(26, 6)) * factor4
        cols[f"{side}_net"] = F.coalesce(post, estimate).cast(NET)
        base_usd = (fee - F.coalesce(F.col(retainers[side]), F.lit(0))).cast(base_type)
        estimate_usd = base_usd * factor4 * rate
        cols[f"{side}_net_usd"] = F.round(F.coalesce(post, estimate_usd), 2).cast(NET)
    return df.withColumns(cols)


NET_SPLIT_COLUMNS = [
    HMID, "contract_id", "transaction_id", "reply_message_id", "award_response", "placement_type",
    "commission", "platform_net", "platform_net_usd", "employer_net", "employer_net_usd",
    "recruiter_net", "recruiter_net_usd",
]


def award_net_split(rows: DataFrame, contract: DataFrame, company: DataFrame,
                    ledger: DataFrame, message: DataFrame, conversion_rate: DataFrame,
                    as_of: dt.date | str | None = None,
                    standard: Decimal = STANDARD_COMMISSION,
                    retained: Decimal = RETAINED_COMMISSION) -> DataFrame:
    """Platform, employer and recruiter nets of each award row, local and USD
    (see :func:`award_split_rows`)."""
    return award_split_rows(rows, contract, company, ledger, message, conversion_rate, as_of,
                            standard, retained).select(NET_SPLIT_COLUMNS)

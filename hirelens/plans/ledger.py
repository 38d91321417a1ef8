"""Ledger measures: placement transactions, signed sums of journal lines and
the nets of a transaction split between platform, recruiter and employer.

Journal lines may repeat exactly; copies share ``entry_id`` and every other
column. Repeated rows are dropped (over the projected columns, which include
``entry_id``) right after a hash-partitioning on the group key, so the
aggregation that follows needs no second shuffle. Lines are always reduced per transaction and company before
meeting the company table, and that join is salted by transaction: the
platform's revenue account appears in nearly every placement, so its company
id is the one hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.joins import latest_per_group, salted_lookup
from hirelens.operators.rows import drop_copies
from hirelens.plans.codes import (
    EMPLOYER_CHART_TYPES, PLACEMENT_TYPES, PLATFORM_CHART_TYPE, PLATFORM_REVENUE_LOOKUP,
    SPEND_TYPES,
)

SID = "submission_id"
TID = "transaction_id"


def debit_plus(amount: str = "amount", code: str = "account_type_code") -> Column:
    """The amount, positive on a debit (``'D'``) line and negative otherwise,
    a NULL account type included."""
    return F.when(F.col(code).eqNullSafe("D"), F.col(amount)).otherwise(-F.col(amount))


def debit_minus(amount: str = "amount", code: str = "account_type_code") -> Column:
    """The amount, negative on a debit (``'D'``) line and positive otherwise."""
    return F.when(F.col(code).eqNullSafe("D"), -F.col(amount)).otherwise(F.col(amount))


def credit_plus(amount: str = "amount", code: str = "account_type_code") -> Column:
    """The amount, positive on a credit (``'C'``) line and negative otherwise,
    a NULL account type included."""
    return F.when(F.col(code).eqNullSafe("C"), F.col(amount)).otherwise(-F.col(amount))


def distinct_lines(lines: DataFrame, by: str) -> DataFrame:
    """Journal lines without exact repeats, hash-partitioned by ``by``."""
    return drop_copies(lines, by)


def company_types(company: DataFrame) -> DataFrame:
    return company.select(F.col("company_id").alias("account_company_id"),
                          F.col("company_type_code").alias("account_company_type"))


def latest_placement_transaction(ledger: DataFrame) -> DataFrame:
    """Per submission, its placement transaction with the highest id, with
    type and date. Refunds, credits and retainers are ignored."""
    placements = ledger.where(F.col(SID).isNotNull()
                              & F.col("transaction_type_id").isin(list(PLACEMENT_TYPES)))
    return latest_per_group(placements, [SID], TID, ["transaction_type_id", "transaction_date"])


def latest_placement_by_type(ledger: DataFrame) -> DataFrame:
    """Per submission and placement type, the highest transaction id of that type."""
    placements = ledger.where(F.col(SID).isNotNull()
                              & F.col("transaction_type_id").isin(list(PLACEMENT_TYPES)))
    return placements.groupBy(SID, "transaction_type_id").agg(F.max(TID).alias(TID))


def employer_spend(ledger: DataFrame, company: DataFrame,
                   types: tuple[int, ...] = SPEND_TYPES) -> DataFrame:
    """Net employer spend per submission: employer-side lines (chart types 1, 2
    and 4 of employer companies) of fee-bearing transactions, debits added and
    everything else subtracted; NULL amounts are skipped.

    Lines are reduced per submission and company before they meet the company
    table, and that join is salted, because one employer may own most lines."""
    lines = (ledger.where(F.col(SID).isNotNull()
                          & F.col("transaction_type_id").isin(list(types))
                          & F.col("account_chart_type_id").isin(list(EMPLOYER_CHART_TYPES)))
             .select(SID, "entry_id", "account_company_id", "account_type_code", "amount"))
    per_company = distinct_lines(lines, SID).groupBy(SID, "account_company_id").agg(
        F.sum(debit_plus()).alias("spend"))
    typed = salted_lookup(per_company, company_types(company), "account_company_id", SID)
    return (typed.where(F.col("account_company_type") == "E").groupBy(SID)
            .agg(F.sum("spend").alias("employer_spend")))


def revenue_modified_totals(ledger: DataFrame) -> DataFrame:
    """Per submission, the sum of ``revmod`` over its distinct transactions."""
    txns = (ledger.where(F.col(SID).isNotNull()).select(SID, TID, "revmod")
            .transform(lambda df: drop_copies(df, SID)))
    return txns.groupBy(SID).agg(F.sum("revmod").alias("revmod_total"))


def revenue_modified_flag(hire: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per hire: ``'TRUE'`` when its submission's transactions carry a positive
    revenue-modification total, else an empty string."""
    totals = revenue_modified_totals(ledger)
    return (hire.select("hire_id", SID).join(totals, SID, "left")
            .select("hire_id", F.when(F.col("revmod_total") > 0, F.lit("TRUE"))
                    .otherwise(F.lit("")).alias("revmod_flag")))


def hire_transaction_nets(ledger: DataFrame, company: DataFrame) -> DataFrame:
    """Platform, recruiter and employer nets of each placement transaction.

    Debits count negative. Platform: chart type 10. Recruiter and employer:
    displayed lines of agency (``R``) and employer (``E``) companies. A net
    is NULL when no line, or only lines with NULL amounts, qualify.
    """
    lines = (ledger.where(F.col("transaction_type_id").isin(list(PLACEMENT_TYPES)))
             .select(TID, "entry_id", "account_company_id", "account_type_code",
                     "account_chart_type_id", "chart_display_flag", "amount"))
    signed = debit_minus()
    per_company = (distinct_lines(lines, TID).groupBy(TID, "account_company_id").agg(
        F.sum(F.when(F.col("account_chart_type_id") == PLATFORM_CHART_TYPE, signed)).alias("p"),
        F.sum(F.when(F.col("chart_display_flag") == "Y", signed)).alias("d"),
    ))
    typed = salted_lookup(per_company, company_types(company), "account_company_id", TID)
    ctype = F.col("account_company_type")
    return typed.groupBy(TID).agg(
        F.sum("p").alias("platform_net"),
        F.sum(F.when(ctype == "R", F.col("d"))).alias("recruiter_net"),
        F.sum(F.when(ctype == "E", F.col("d"))).alias("employer_net"),
    )


def award_transaction_nets(ledger: DataFrame, company: DataFrame) -> DataFrame:
    """Posted platform, employer and recruiter nets of placement transactions.

    Platform: employer-company lines of the platform revenue lookup, credits
    positive. Employer: other employer-company lines, debits positive.
    Recruiter: agency-company lines, credits positive. Computed from the
    ledger alone, so it never re-reads the award rows that use it.
    """
    lines = (ledger.where(F.col("transaction_type_id").isin(list(PLACEMENT_TYPES)))
             .select(TID, "entry_id", "account_company_id", "account_type_code",
                     "chart_lookup_id", "amount"))
    is_revenue = F.col("chart_lookup_id") == PLATFORM_REVENUE_LOOKUP
    per_company = (distinct_lines(lines, TID).groupBy(TID, "account_company_id").agg(
        F.sum(F.when(is_revenue, credit_plus())).alias("rev"),
        F.sum(F.when(~is_revenue, debit_plus())).alias("other"),
        F.sum(credit_plus()).alias("all_credit"),
    ))
    typed = salted_lookup(per_company, company_types(company), "account_company_id", TID)
    ctype = F.col("account_company_type")
    return typed.groupBy(TID).agg(
        F.sum(F.when(ctype == "E", F.col("rev"))).alias("posted_platform_net"),
        F.sum(F.when(ctype == "E", F.col("other"))).alias("posted_employer_net"),
        F.sum(F.when(ctype == "R", F.col("all_credit"))).alias("posted_recruiter_net"),
    )

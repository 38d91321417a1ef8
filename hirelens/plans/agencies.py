"""How recruiting agencies perform, what they earn, and which of their candidates are one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators.graph import connected_components
from hirelens.operators.joins import salted_lookup
from hirelens.operators.rows import drop_copies
from hirelens.plans.codes import IN_PERSON_STATUSES, PHONE_STATUSES

SID, PID, CID = "submission_id", "job_posting_id", "company_id"
MONEY = T.DecimalType(28, 2)


def month_of(column: str) -> Column:
    return F.trunc(column, "month")


def until_next_month(rows: DataFrame, keys: list[str], last: Column) -> DataFrame:
    """``rows`` of single months, each repeated for the months up to the next one of its ``keys``
    or up to ``last``. ``given`` tells a row's own month from the ones added."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    end = F.coalesce(F.add_months(following, -1), last)
    months = F.sequence("month", end, F.expr("INTERVAL 1 MONTH"))
    return (rows.withColumn("months", months).withColumn("given", F.col("month"))
            .withColumn("month", F.explode("months")).withColumn("given", F.col("given") == F.col("month")).drop("months"))


def agency_monthly_statement(ledger: DataFrame, company: DataFrame, hire: DataFrame) -> DataFrame:
    """Per agency, hire currency and month: the journal lines shown to the agency, and its balance
    before, what it earned, what was deducted and its balance after. Debits lower the balance.

    Months without lines carry the balance on, up to the last month in which any agency has a line.
    """
    sign = F.when(F.col("account_type_code").eqNullSafe("D"), -F.col("amount")).otherwise(F.col("amount"))
    lines = drop_copies(ledger.where("chart_display_flag = 'Y'").select(
        "entry_id", SID, F.col("account_company_id").alias(CID), month_of("transaction_date").alias("month"),
        sign.alias("moved")), "entry_id")
    per_submission = lines.groupBy(SID, CID, "month").agg(
        F.count("*").alias("lines"), F.sum(F.when(F.col("moved") > 0, F.col("moved"))).alias("earned"),
        F.sum(F.when(F.col("moved") < 0, F.col("moved"))).alias("deducted"))
    currencies = hire.groupBy(SID).agg(F.upper(F.trim(F.min_by("currency_code", "hire_id"))).alias("currency_code"))
    agencies = company.where("company_type_code = 'R'").select(CID)
    known = per_submission.where(F.col(SID).isNotNull()).join(currencies, SID, "left").unionByName(
        per_submission.where(F.col(SID).isNull()).withColumn("currency_code", F.lit(None).cast("string")))
    keys = [CID, "currency_code"]
    monthly = known.groupBy(*keys, "month").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("earned"), F.lit(0)).alias("earned"),
        F.coalesce(F.sum("deducted"), F.lit(0)).alias("deducted")).join(agencies, CID)
    so_far = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    monthly = monthly.withColumn("closing", F.sum(F.col("earned") + F.col("deducted")).over(so_far))
    own = lambda name: F.when(F.col("given"), F.col(name)).otherwise(0)
    last = monthly.select(F.max("month")).scalar()
    return until_next_month(monthly, keys, last).select(
        *keys, "month", own("lines").cast("long").alias("lines"),
        (F.col("closing") - own("earned") - own("deducted")).cast(MONEY).alias("opening_balance"),
        own("earned").cast(MONEY).alias("earned"), own("deducted").cast(MONEY).alias("deducted"),
        F.col("closing").cast(MONEY).alias("closing_balance"))


def agency_scorecard(submission: DataFrame, history: DataFrame, person: DataFrame, company: DataFrame,
                     hire: DataFrame, nets: DataFrame) -> DataFrame:
    """Per agency: its submissions, their postings, how many were interviewed and hired, how many
    hires an average agency would have on the same postings, and what the agency earned.

    ``nets`` are the ledger nets of hires. A posting's submissions are first summed per agency, so
    one with very many of them is a few rows when agencies are compared.
    """
    agencies = person.join(company.where("company_type_code = 'R'").select(CID), CID, "left_semi").select(
        F.col("person_id").alias("recruiter_person_id"), CID)
    subs = drop_copies(submission.select(SID, PID, "recruiter_person_id"), SID).join(agencies, "recruiter_person_id")
    interviews = history.where(F.col("status").isin(*PHONE_STATUSES, *IN_PERSON_STATUSES)).select(SID).distinct()
    first = hire.groupBy(SID).agg(F.min("hire_id").alias("hire_id")).join(
        nets.select("hire_id", "recruiter_net_usd"), "hire_id", "left").select(SID, "recruiter_net_usd", F.lit(1).alias("hired"))
    per_posting = (subs.join(interviews.withColumn("interviewed", F.lit(1)), SID, "left").join(first, SID, "left")
                   .groupBy(PID, CID).agg(F.count("*").alias("submissions"), F.count("interviewed").alias("interviewed"),
                                          F.count("hired").alias("hired"), F.sum("recruiter_net_usd").alias("earned_usd")))
    share = per_posting.groupBy(PID).agg((F.sum("hired") / F.sum("submissions")).alias("share"))
    total = (per_posting.join(share, PID).groupBy(CID)
             .agg(F.sum("submissions").alias("submissions"), F.count("*").alias("postings"),
                  F.sum("interviewed").alias("interviewed"), F.sum("hired").alias("hired"),
                  F.sum(F.col("submissions") * F.col("share")).alias("expected_hired"), F.sum("earned_usd").alias("earned_usd")))
    return total.select(CID, "submissions", "postings", "interviewed", "hired", "expected_hired",
                        F.try_divide("hired", "expected_hired").alias("hire_index"), F.col("earned_usd").cast(MONEY))


def candidate_identity(submission: DataFrame, person: DataFrame) -> DataFrame:
    """Per candidate record: the person it belongs to, named by their lowest candidate id, how many
    records that person has, and how many agencies submitted them.

    Records that share an email address, whatever its case, are one person, and so are those linked
    through others. A mailbox used for very many candidates is one lowest id to each of them.
    """
    emails = submission.select("candidate_id", F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email")).where(
        "email IS NOT NULL").distinct()
    lowest = emails.groupBy("email").agg(F.min("candidate_id").alias("a"))
    links = salted_lookup(emails, lowest, "email", "candidate_id").select("a", F.col("candidate_id").alias("b"))
    candidates = submission.select("candidate_id").distinct()
    people = (candidates.join(connected_components(links).withColumnRenamed("id", "candidate_id"), "candidate_id", "left")
              .select("candidate_id", F.coalesce("component", "candidate_id").alias("identity_id")))
    agencies = person.select(F.col("person_id").alias("recruiter_person_id"), CID)
    submitted = (submission.select("candidate_id", "recruiter_person_id").distinct().join(agencies, "recruiter_person_id")
                 .select("candidate_id", CID).distinct().join(people, "candidate_id").groupBy("identity_id", CID).count()
                 .groupBy("identity_id").agg(F.count("*").alias("agencies")))
    sizes = people.groupBy("identity_id").agg(F.count("*").alias("candidate_ids")).join(submitted, "identity_id", "left")
    return salted_lookup(people, sizes, "identity_id", "candidate_id").select(
        "candidate_id", "identity_id", "candidate_ids", F.coalesce("agencies", F.lit(0).cast("long")).alias("agencies"))

"""Posting reports in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.rows import drop_copies
from hirelens.plans.currency import posted_at, to_usd, usd_intervals, with_usd_rate

PID = "job_posting_id"

POSTING_USD_COLUMNS = [
    "creation_date", "posting_effective_date", "company_name", "job_posting_id", "hire_id",
    "bounty", "bounty_usd", "fee_amount", "salary_maximum_usd", "salary_maximum_range",
    "salary_minimum_usd", "salary_minimum_range",
]


def posting_usd_report(job_posting: DataFrame, company: DataFrame, submission: DataFrame,
                       hire: DataFrame, conversion_rate: DataFrame) -> DataFrame:
    """Postings with each of their hires, the flat fee and salary range in US
    dollars at the posting's rate on the day it went live; contract postings
    get no US-dollar salary range. A posting without hires has one row.

    The rate is looked up once per posting, before the hires are joined.
    """
    names = company.select(F.col("company_id"), F.col("name").alias("company_name"))
    post = job_posting.select(
        PID, "company_id", "creation_date", "posting_effective_date", "currency_code", "bounty",
        "salary_minimum_range", "salary_maximum_range", "contract_job_posting_id",
        posted_at(F.col("posting_effective_date"), F.col("creation_date")).alias("posted_at"))
    rated = with_usd_rate(post, "currency_code", "posted_at", usd_intervals(conversion_rate),
                          rate="rate")
    direct = F.col("contract_job_posting_id").isNull()
    rate = F.col("rate")
    priced = rated.join(names, "company_id", "left").select(
        "*",
        to_usd(F.col("bounty"), rate).alias("bounty_usd"),
        F.when(direct, to_usd(F.col("salary_minimum_range"), rate)).alias("salary_minimum_usd"),
        F.when(direct, to_usd(F.col("salary_maximum_range"), rate)).alias("salary_maximum_usd"))
    subs = drop_copies(submission.select("submission_id", PID), "submission_id")
    hires = (hire.select("hire_id", "submission_id", F.col("award").alias("fee_amount"))
             .join(subs, "submission_id").drop("submission_id"))
    return priced.join(hires, PID, "left").select(POSTING_USD_COLUMNS)

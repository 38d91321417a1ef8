"""Profiles of companies and users: master user, company settings, recruiter
and hiring-manager profiles.

They read ``company`` and ``person``. Inputs kept elsewhere (relationships,
country groups, ATS vendors, suppression lists) are optional DataFrames; when
one is missing, the columns it feeds are NULL or take their documented
fallback, as a left join to an empty table would give.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.scalars import days_between, is_y, run_date
from hirelens.plans.details import posting_entitlements, primary_addresses, referral_attribution

ACTIVE = "A"
MASTER_RELATIONSHIP = "CM"


def master_employer(company: DataFrame, person: DataFrame,
                    relationship: DataFrame | None = None) -> DataFrame:
    """A company's master user and referral code.

    The master is the active person of the newest ``CM`` relationship to the
    company; without one, the company's lowest active person id. The
    referral code is the master's, or else that of the company's lowest
    person id, active or not. Of relationships equally new, the one with the
    lower person id counts.
    """
    active = person.where(F.col("person_status_code") == ACTIVE)
    fallback = (person.groupBy("company_id").agg(
        F.min_by("recruiter_referral_code", "person_id").alias("fallback_code"))
        .join(active.groupBy("company_id").agg(F.min("person_id").alias("fallback_master")),
              "company_id", "full"))
    out = company.select("company_id").join(fallback, "company_id", "left")
    if relationship is not None:
        cm = (relationship.where(F.col("relationship_type_code") == MASTER_RELATIONSHIP)
              .join(active.select(F.col("person_id").alias("source_party_id"),
                                  F.col("recruiter_referral_code").alias("master_code")),
                    "source_party_id"))
        newest = F.struct("creation_date", -F.col("source_party_id"))
        cm = cm.groupBy("target_party_id").agg(
            F.max_by(F.struct("source_party_id", "master_code"), newest).alias("m")
        ).select("target_party_id", "m.source_party_id", "m.master_code")
        cm = cm.select(F.col("target_party_id").alias("company_id"),
                       F.col("source_party_id").alias("cm_master"), "master_code")
        out = out.join(cm, "company_id", "left")
    else:
        out = out.withColumns({"cm_master": F.lit(None).cast("long"),
                               "master_code": F.lit(None).cast("string")})
    has_cm = F.col("cm_master").isNotNull()
    return out.select(
        "company_id",
        F.when(has_cm, F.col("cm_master")).otherwise(F.col("fallback_master")).alias("master_employer_id"),
        F.when(has_cm, F.col("master_code")).otherwise(F.col("fallback_code")).alias("referral_code"))


def employer_company_profile(company: DataFrame, person: DataFrame,
                             relationship: DataFrame | None = None,
                             countries: DataFrame | None = None) -> DataFrame:
    """Employer companies with their settings as booleans, handler, payment
    term, master user and referral code, and allowed posting groups and
    countries when ``countries`` (from ``allowed_countries``) is given."""
    employers = company.where(F.col("company_type_code") == "E")
    master = master_employer(employers, person, relationship)
    out = employers.join(master, "company_id", "left")
    if countries is not None:
        out = out.join(countries, "company_id", "left")
    else:
        out = out.withColumns({"allowed_posting_groups": F.lit(None).cast("string"),
                               "allowed_posting_countries": F.lit(None).cast("string")})
    return out.select(
        "company_id", "name", "legal_company_name", "company_website", "parent_id",
        "payment_term", F.col("workflow_handler_name").alias("company_handler"),
        is_y("retained_allowed_flag").alias("retained_allowed"),
        is_y("extend_credit_flag").alias("extend_credit"),
        "retained_gross_up_flag", "creation_date", "master_employer_id", "referral_code",
        "allowed_posting_groups", "allowed_posting_countries")


def _user_profile(person: DataFrame, company: DataFrame, company_type: str,
                  as_of: dt.date | str | None) -> DataFrame:
    companies = company.where(F.col("company_type_code") == company_type).select(
        "company_id", F.col("name").alias("company_name"),
        F.col("workflow_handler_name").alias("company_handler"), "payment_term")
    return person.join(companies, "company_id").withColumns({
        "email": F.lower(F.trim(F.col("email_address"))),
        "is_internal": is_y("internal_user_flag"),
        "is_terminated": is_y("terminated_flag"),
        "is_active": F.col("person_status_code").eqNullSafe(ACTIVE),
        "days_since_login": days_between(F.col("last_login"), run_date(as_of)),
    })


def with_address(users: DataFrame, key: str, party_detail: DataFrame) -> DataFrame:
    """``users`` with their newest primary address, NULL if they have none."""
    return users.join(primary_addresses(party_detail).withColumnRenamed("party_id", key), key, "left")


def recruiter_profile(person: DataFrame, company: DataFrame, party_detail: DataFrame,
                      as_of: dt.date | str | None) -> DataFrame:
    """Recruiters (people of agency companies): name (NULL when a part is
    missing), normalised email, status flags, agency, activation and login
    recency, their own referral code, the code and company that referred them
    and their newest primary address."""
    referred = referral_attribution(party_detail, person, company).select(
        "recruiter_id", F.col("referral_code").alias("referred_by_code"), "company_referral")
    p = _user_profile(person, company, "R", as_of)
    profiles = p.select(
        F.col("person_id").alias("recruiter_id"), "company_id",
        F.col("company_name").alias("agency_name"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "person_status_code", "is_active", "is_internal", "is_terminated",
        "initial_activation_date", "last_login", "days_since_login",
        "recruiter_referral_code", "workflow_handler_name").distinct()
    return with_address(profiles.join(referred, "recruiter_id", "left"), "recruiter_id", party_detail)


def employer_user_profile(person: DataFrame, company: DataFrame, party_detail: DataFrame,
                          as_of: dt.date | str | None) -> DataFrame:
    """Hiring managers (people of employer companies): name with missing parts
    as empty strings, normalised email, status flags, company, handler, term,
    activation and login recency, referral code, the job types that they may
    post and their newest primary address."""
    p = _user_profile(person, company, "E", as_of)
    name = F.concat(F.coalesce(F.col("first_name"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("last_name"), F.lit("")))
    profiles = p.select(
        F.col("person_id").alias("employer_user_id"), "company_id", "company_name",
        name.alias("full_name"), "email", "person_status_code", "is_active", "is_internal",
        "is_terminated", "company_handler", "payment_term", "initial_activation_date",
        "last_login", "days_since_login", "hiring_manager_referral_code",
        F.col("workflow_handler_name").alias("user_handler"))
    entitled = posting_entitlements(person, company, party_detail).drop("company_id")
    return with_address(profiles.join(entitled, "employer_user_id", "left"), "employer_user_id", party_detail)

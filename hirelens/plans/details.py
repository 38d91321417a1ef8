"""Reports from the lists that postings, people, companies and submissions carry with them:
award answers, addresses, countries, referrals, contract staffing and the sales team's records.

A list is read inside its row wherever a report has one row per owner, so nothing is exploded or
grouped. Lists are short, as people write them: a company's addresses, a submission's answers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.scalars import is_y
from hirelens.operators.joins import salted_lookup
from hirelens.operators.rows import drop_copies

# Award questions reported as their own columns.
PIVOTED_QUESTIONS = {2: "hiring_manager", 24: "internal_job_id", 25: "purchase_order"}
# Diversity certifications reported as one Y/N flag each, in report order.
DIVERSITY_CODES = ("MBE", "SDVO", "VO", "WBE", "DBE", "LBE", "SBE")
ADDRESS_TYPES = ("Primary", "Billing", "Worksite")
# CRM lifecycle stage id shown as a former customer.
FORMER_CUSTOMER_STAGE = "34428698"
ROOT_PARENT_ID = 1


def filled(text: Column) -> Column:
    """``text`` without surrounding spaces, or NULL if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def joined(items: Column, sep: str) -> Column:
    """A list as text, without its NULLs; NULL if nothing is left."""
    items = F.filter(items, lambda x: x.isNotNull())
    return F.when(F.size(items) > 0, F.array_join(items, sep))


# Award answers -----------------------------------------------------------------------

def answer_list(required: int) -> Column:
    """``question: answer`` for each answer to a required (1) or an optional (0) question, in the
    order of the questions; answers to the same question stay in the order given."""
    numbered = F.transform("award_answers", lambda x, i: F.struct(
        x["award_question_id"].alias("id"), i.alias("at"), x["required"].alias("required"),
        F.concat(x["question"], F.lit(": "), x["answer"]).alias("text")))
    wanted = F.array_sort(F.filter(numbered, lambda x: x["required"] == required))
    return joined(F.transform(wanted, lambda x: x["text"]), "; ")


def answer_to(question: int) -> Column:
    """The answer to one question; of several, the last that says anything."""
    said = F.filter("award_answers", lambda x: (x["award_question_id"] == question) & filled(x["answer"]).isNotNull())
    return F.try_element_at(said, F.lit(-1))["answer"]


def hiring_companies(submission: DataFrame, job_posting: DataFrame, person: DataFrame) -> DataFrame:
    """``submission_id, company_id``: the company of each submission's hiring manager."""
    subs = drop_copies(submission.select("submission_id", "job_posting_id"), "submission_id")
    managers = job_posting.select("job_posting_id", F.col("hiring_manager_person_id").alias("person_id")).join(
        person.select("person_id", "company_id"), "person_id").select("job_posting_id", "company_id")
    return salted_lookup(subs, managers, "job_posting_id", "submission_id", how="inner").select(
        "submission_id", "company_id")


def answer_columns() -> list[Column]:
    """All that a row's ``award_answers`` say: both lists and the answers with columns of their own."""
    return [answer_list(1).alias("required_answers"), answer_list(0).alias("optional_answers"),
            *[answer_to(question).alias(name) for question, name in PIVOTED_QUESTIONS.items()]]


def award_answers_list(submission_detail: DataFrame, companies: DataFrame) -> DataFrame:
    """Per submission with award answers and the employer who asked: the answers to required and
    to optional questions as two texts.

    Questions answered twice are listed twice. An answer of NULL is left out, an empty one is
    kept. Questions that the employer doesn't ask (``required`` is NULL) are in neither text.
    """
    rows = submission_detail.where(F.size("award_answers") > 0).select(
        "submission_id", *answer_columns()[:2])
    return rows.join(companies, "submission_id").select(
        "submission_id", "company_id", "required_answers", "optional_answers")


def award_answers_pivot(submission_detail: DataFrame) -> DataFrame:
    """Per submission that answered one of them: hiring manager, internal job id and purchase
    order. Where a question was answered twice, the later answer counts."""
    return (submission_detail.where(F.size("award_answers") > 0).select("submission_id", *answer_columns()[2:])
            .where(F.coalesce(*PIVOTED_QUESTIONS.values()).isNotNull()))


# Addresses ---------------------------------------------------------------------------

def newest_address(kind: str) -> Column:
    """The whole address of a type with the highest id, the type in any case."""
    known = F.filter("addresses", lambda x: F.lower(F.trim(x["address_type"])) == kind.lower())
    return F.reduce(known, F.get(known, F.lit(0)),
                    lambda best, x: F.when(x["address_id"] > best["address_id"], x).otherwise(best))


def primary_addresses(party_detail: DataFrame) -> DataFrame:
    """``party_id`` and its newest primary address, for parties that have one."""
    parts = ("address_1", "address_2", "postal_code", "city", "state", "country")
    return (party_detail.select("party_id", newest_address("Primary").alias("address"))
            .where("address IS NOT NULL").select("party_id", *[F.col("address")[p].alias(p) for p in parts]))


def company_address_report(party_detail: DataFrame, company: DataFrame) -> DataFrame:
    """Every address of a company with a known type; the case of the type doesn't matter."""
    rows = (party_detail.select(F.col("party_id").alias("company_id"), F.explode("addresses").alias("a"))
            .withColumn("type", F.initcap(F.trim("a.address_type"))).where(F.col("type").isin(*ADDRESS_TYPES)))
    return rows.join(company.select("company_id"), "company_id").select(
        "company_id", "a.address_id", "a.address_1", "a.address_2", "a.created_by", "a.creation_date",
        "a.modified_by", "a.modified_date", "a.postal_code", "a.city", "a.state", "a.country",
        F.col("type").alias("address_type"))


def five_digits(code: Column) -> Column:
    """A postal code without spaces or a four-digit suffix, its leading zeros restored."""
    digits = F.regexp_extract(F.trim(code), r"^(\d{1,5})(-\d{4})?$", 1)
    return F.when(digits != "", F.lpad(digits, 5, "0"))


def postal_county_enrichment(users: DataFrame, party_detail: DataFrame, classification: DataFrame) -> DataFrame:
    """``users`` (with ``person_id``) and the county of their newest primary address: the postal
    code as it is looked up, the county's code and name, the city and the state. Users without a
    known code stay, with NULLs."""
    codes = primary_addresses(party_detail).select(
        F.col("party_id").alias("person_id"), five_digits(F.col("postal_code")).alias("county_postal_code"))
    places = classification.where("kind = 'postal_code'").select(
        F.col("code").alias("county_postal_code"), F.col("parent_code").alias("county_code"),
        F.col("name").alias("county_city"), F.col("top_display_name").alias("county_state"),
        F.col("parent_name").alias("county_name"))
    return users.join(codes.join(places, "county_postal_code", "left"), "person_id", "left")


# People and companies ----------------------------------------------------------------

def referral_attribution(party_detail: DataFrame, person: DataFrame, company: DataFrame) -> DataFrame:
    """Per recruiter with a referral slot: the referral code used, else the referrer's own code, the
    referrer, and the referrer's company if it is an employer.

    Of several slots the first with a code counts, else the first that names a referrer. An unknown
    referrer leaves both columns about them NULL.
    """
    slots = F.col("referral_slots")
    first = lambda test: F.get(F.filter(slots, test), F.lit(0))
    picked = party_detail.where(F.size(slots) > 0).select(
        F.col("party_id").alias("person_id"),
        F.coalesce(first(lambda x: filled(x["referral_code_used"]).isNotNull()),
                   first(lambda x: x["referrer_id"].isNotNull()), F.get(slots, F.lit(0))).alias("slot"))
    agencies = company.where("company_type_code = 'R'").select("company_id")
    recruiters = person.join(agencies, "company_id", "left_semi").select("person_id")
    employers = company.where("company_type_code = 'E'").select("company_id", F.col("name").alias("company_referral"))
    referrers = person.select(F.col("person_id").alias("referrer_id"), "company_id",
                              F.col("recruiter_referral_code").alias("own_code")).join(employers, "company_id", "left")
    rows = picked.join(recruiters, "person_id").select(
        F.col("person_id").alias("recruiter_id"), "slot.referrer_id", filled(F.col("slot.referral_code_used")).alias("used"))
    return rows.join(referrers, "referrer_id", "left").select(
        "recruiter_id", F.coalesce("used", filled(F.col("own_code"))).alias("referral_code"), "referrer_id",
        "company_referral")


def allowed_countries(party_detail: DataFrame) -> DataFrame:
    """Per company with country groups: their names, joined by ``', '``, and the names of their
    countries, joined by a space, both sorted.

    A group's name comes once for each of its countries, and a country once for each group that
    holds it, so that a reader sees how wide and how overlapping the groups are. A group listed
    twice counts once. Groups without countries allow nothing and are left out; those without a
    name still add their countries.
    """
    groups = F.filter(F.array_distinct("country_groups"), lambda g: F.size(g["countries"]) > 0)
    pairs = F.flatten(F.transform(groups, lambda g: F.transform(
        F.filter(g["countries"], lambda c: c.isNotNull()),
        lambda c: F.struct(g["group_name"].alias("group"), c.alias("country")))))
    return (party_detail.select(F.col("party_id").alias("company_id"), pairs.alias("pairs")).where("size(pairs) > 0")
            .select("company_id", joined(F.array_sort("pairs.group"), ", ").alias("allowed_posting_groups"),
                    joined(F.array_sort("pairs.country"), " ").alias("allowed_posting_countries")))


def posting_entitlements(person: DataFrame, company: DataFrame, party_detail: DataFrame) -> DataFrame:
    """Which job types each hiring manager may post.

    Retained postings also need the right to direct ones and the company's consent; contingent ones
    need an active employer of record that the company may use. A missing flag means no.
    """
    companies = company.where("company_type_code = 'E'").select(
        "company_id", is_y("retained_allowed_flag").alias("company_retained"))
    vendors = party_detail.select(F.col("party_id").alias("company_id"), F.exists(
        "contract_vendors", lambda v: is_y(v["allowed_flag"]) & is_y(v["vendor_active_flag"])).alias("has_vendor"))
    flags = party_detail.select(F.col("party_id").alias("person_id"), *[
        is_y(f"{kind}_allowed_flag").alias(kind) for kind in ("direct_hire", "retained", "contingent")])
    rows = (person.select("person_id", "company_id").join(companies.join(vendors, "company_id", "left"), "company_id")
            .join(flags, "person_id", "left"))
    yes: Callable[[str], Column] = lambda name: F.coalesce(F.col(name), F.lit(False))
    return rows.select(
        F.col("person_id").alias("employer_user_id"), "company_id", yes("direct_hire").alias("direct_allowed"),
        (yes("direct_hire") & yes("retained") & F.col("company_retained")).alias("retained_allowed"),
        (yes("contingent") & yes("has_vendor")).alias("contingent_allowed"))


def diversity_flags(companies: DataFrame, company_diversity_status: DataFrame,
                    codes: Sequence[str] = DIVERSITY_CODES) -> DataFrame:
    """Per company: one Y/N flag per diversity certification, from one
    aggregation over the certifications and one left join."""
    code = F.col("diversity_status_code")
    flags = company_diversity_status.groupBy("company_id").agg(
        *[F.bool_or(code == c).alias(c.lower()) for c in codes])
    out = companies.select("company_id").join(flags, "company_id", "left")
    return out.select("company_id", *[
        F.when(F.coalesce(F.col(c.lower()), F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))
        .alias(f"diversity_{c.lower()}") for c in codes])


# The sales team's records ------------------------------------------------------------

def last_business_review(party_detail: DataFrame) -> DataFrame:
    """Per CRM company that had one: the latest start of a business review, a meeting whose
    activity type contains ``QBR``. Employers that share a CRM company share its meetings."""
    reviews = F.filter("crm_meetings", lambda m: m["activity_type"].contains("QBR"))
    latest = F.array_max(F.transform(reviews, lambda m: m["meeting_start_time"]))
    return (party_detail.where("crm_company_id IS NOT NULL").groupBy("crm_company_id")
            .agg(F.max(latest).alias("last_business_review")).where("last_business_review IS NOT NULL"))


def crm_company_enrichment(party_detail: DataFrame) -> DataFrame:
    """Every employer that the sales team has a record of, with the CRM company's last business
    review, its type, its lifecycle stage (one stage number means a former customer) and its owner."""
    stage = F.col("crm_lifecycle_stage")
    mapped = party_detail.where("crm_company_id IS NOT NULL").select(
        "crm_company_id", F.col("party_id").alias("company_id"), "crm_company_type",
        F.when(stage == FORMER_CUSTOMER_STAGE, "Former Customer").otherwise(stage).alias("crm_lifecycle_stage"),
        "crm_owner_name")
    return last_business_review(party_detail).join(mapped, "crm_company_id", "right")


# Contract staffing -------------------------------------------------------------------

# Columns of the staffing report, and their display labels in the contractor report, as the
# reporting tool expects them (including its spelling of the bill rate label).
CONTRACTOR_LABELS = {
    "assignment_id": "ASSIGNMENT ID",
    "submission_id": "WORKER SUBMISSION ID",
    "assignment_status": "WORKER ASSIGNMENT STATUS",
    "active": "ACTIVE",
    "hired": "HIRED",
    "staffing_award_message_id": "STAFFING ASSIGNMENT AWARD MESSAGE ID",
    "created_by": "STAFFING ASSIGNMENT CREATED BY",
    "creation_date": "STAFFING ASSIGNMENT CREATION DATE",
    "modified_by": "STAFFING ASSIGNMENT MODIFIED BY",
    "modified_date": "STAFFING ASSIGNMENT MODIFIED DATE",
    "business_unit": "STAFFING ASSIGNMENT BUSINESS UNIT",
    "hiring_manager_name": "STAFFING ASSIGNMENT HIRING MANAGER NAME",
    "hiring_manager_email": "STAFFING ASSIGNMENT HIRING MANAGER EMAIL",
    "hiring_manager_phone": "STAFFING ASSIGNMENT HIRING MANAGER PHONE",
    "hiring_manager_role": "STAFFING ASSIGNMENT HIRING MANAGER ROLE",
    "time_approver_name": "STAFFING ASSIGNMENT TIME APPROVER NAME",
    "time_approver_email": "STAFFING ASSIGNMENT TIME APPROVER EMAIL",
    "time_approver_phone": "STAFFING ASSIGNMENT TIME APPROVER PHONE",
    "start_date": "STAFFING ASSIGNMENT START DATE",
    "end_date": "STAFFING ASSIGNMENT END DATE",
    "bill_rate": "WORKER BIILL RATE",
    "pay_rate": "WORKER PAY RATE",
    "worker_type": "WORKER TYPE",
    "eor_name": "EOR NAME",
}
# Names that a staffing assignment's own fields get in the report.
STAFFING_NAMES = {
    "active_flag": "active", "hired_flag": "hired", "contract_begin_date": "start_date",
    "contract_end_date": "end_date", "bill_rate_maximum": "bill_rate", "pay_rate_maximum": "pay_rate",
    "employee_type": "worker_type", "vendor_id": "eor_id", "reference_id": "worker_id",
}


def staffing_assignments(submission_detail: DataFrame, company: DataFrame) -> DataFrame:
    """Contract staffing assignments that have a status, with their maximum bill and pay rates and
    their employer of record, if there is one."""
    rows = submission_detail.select("submission_id", F.inline("staffing_assignments")).where(
        "assignment_status IS NOT NULL").withColumnsRenamed(STAFFING_NAMES)
    vendors = company.select(F.col("company_id").alias("vendor_company_id"), F.col("name").alias("eor_name"))
    return salted_lookup(rows, vendors, "vendor_company_id", "assignment_id").select(
        *CONTRACTOR_LABELS, "eor_id", "worker_id")


def staffing_assignment_report(submission_detail: DataFrame, company: DataFrame) -> DataFrame:
    """The staffing assignments (see :func:`staffing_assignments`) in the order of their ids."""
    return staffing_assignments(submission_detail, company).orderBy("assignment_id")


def contractor_assignment_report(submission_detail: DataFrame, company: DataFrame) -> DataFrame:
    """The staffing assignments under their display labels, without the ids of the employer of
    record and the worker."""
    return staffing_assignments(submission_detail, company).select(
        [F.col(name).alias(label) for name, label in CONTRACTOR_LABELS.items()])


# Places and taxonomies ---------------------------------------------------------------

def country_of(locations: Column) -> Column:
    """The country at the end of a location text such as ``City, Region, Country``.

    Of several locations, separated by semicolons, the last counts. Names in lower case get
    capitals. A text without a comma is taken whole; one that ends in a comma has no country.
    """
    last = filled(F.substring_index(F.substring_index(F.rtrim(locations), ";", -1), ",", -1))
    return F.when(last == F.lower(last), F.initcap(last)).otherwise(last)


def hire_geography(rows: DataFrame, posting_detail: DataFrame) -> DataFrame:
    """Per hire: ``US`` if the posting's countries name the United States, or name none and the
    posting pays in US dollars, else ``International``; and the country of its location.

    ``rows`` are hires with ``job_posting_id`` and ``posting_currency``.
    """
    places = posting_detail.select("job_posting_id", "countries", "full_locations")
    countries = filled(F.lower("countries"))
    us = countries.contains("united states") | (countries.isNull() & (F.upper(F.trim("posting_currency")) == "USD"))
    joined_rows = salted_lookup(rows.select("hire_id", "job_posting_id", "posting_currency"), places, "job_posting_id", "hire_id")
    return joined_rows.select(
        "hire_id", F.when(F.coalesce(us, F.lit(False)), "US").otherwise("International").alias("hire_international"),
        country_of(F.col("full_locations")).alias("location_country"))


def taxonomy_tree(classification: DataFrame, kind: str) -> DataFrame:
    """The industries or job categories with their report parent (the top display name) and child
    (``None Selected`` directly under the root, else their own name)."""
    return classification.where(F.col("kind") == kind).select(
        F.col("classification_id").alias("id"), "name", "parent_id", "parent_name",
        F.col("top_display_name").alias(f"parent_{kind}"),
        F.when(F.col("parent_id") == ROOT_PARENT_ID, "None Selected").otherwise(F.col("name")).alias(f"child_{kind}"))

"""Declared schemas of the twelve operational tables and the four that add details to them.

Every reader checks the stored columns against these before any job runs, so
a missing column or an unreadable type fails at analysis time instead of
producing silently wrong reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
PCT = T.DecimalType(5, 2)
FRAC = T.DecimalType(5, 4)
RATE = T.DecimalType(12, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "company": _schema(
        ("company_id", LONG), ("company_type_code", STR), ("name", STR),
        ("legal_company_name", STR), ("description", STR), ("company_website", STR),
        ("parent_id", LONG), ("payment_term", INT), ("workflow_handler_name", STR),
        ("retained_allowed_flag", STR), ("retained_gross_up_flag", STR),
        ("extend_credit_flag", STR), ("creation_date", TS), ("modified_date", TS)),
    "person": _schema(
        ("person_id", LONG), ("company_id", LONG), ("first_name", STR), ("last_name", STR),
        ("email_address", STR), ("person_status_code", STR),
        ("initial_activation_date", TS), ("last_login", TS), ("workflow_handler_name", STR),
        ("recruiter_referral_code", STR), ("hiring_manager_referral_code", STR),
        ("referral_program_id", LONG), ("internal_user_flag", STR), ("terminated_flag", STR),
        ("creation_date", TS), ("modified_date", TS)),
    "job_posting": _schema(
        ("job_posting_id", LONG), ("posting_number", LONG), ("company_id", LONG),
        ("hiring_manager_person_id", LONG), ("title", STR), ("workflow_handler_name", STR),
        ("posting_status_code", STR), ("currency_code", STR), ("bounty", MONEY),
        ("flat_fee_flag", STR), ("retained_flag", STR), ("salary_minimum_range", MONEY),
        ("salary_maximum_range", MONEY), ("posting_effective_date", TS),
        ("creation_date", TS), ("contract_job_posting_id", LONG)),
    "submission": _schema(
        ("submission_id", LONG), ("job_posting_id", LONG), ("candidate_id", LONG),
        ("recruiter_person_id", LONG), ("name", STR), ("email", STR), ("title", STR),
        ("submission_status", STR), ("creation_date", TS), ("created_by", LONG),
        ("modified_by", LONG), ("modified_date", TS)),
    "submission_status_history": _schema(
        ("submission_status_history_id", LONG), ("submission_id", LONG), ("status", STR),
        ("creation_date", TS), ("created_by", LONG), ("modified_by", LONG),
        ("modified_date", TS)),
    "hire_message": _schema(
        ("hire_message_id", LONG), ("message_id", LONG), ("submission_id", LONG),
        ("hire_date", TS), ("salary", MONEY), ("salary_percent_award", PCT),
        ("currency_code", STR), ("offer_accepted_date", TS)),
    "message": _schema(
        ("message_id", LONG), ("parent_message_id", LONG), ("sending_person_id", LONG),
        ("receiving_person_id", LONG), ("creation_date", TS),
        ("hire_response_type_code", STR)),
    "hire": _schema(
        ("hire_id", LONG), ("submission_id", LONG), ("comp_owner_id", LONG),
        ("hire_date", TS), ("currency_code", STR), ("salary", MONEY),
        ("salary_percent_award", PCT), ("award", MONEY), ("purchase_order", STR),
        ("created_by", LONG), ("creation_date", TS), ("modified_by", LONG),
        ("modified_date", TS)),
    "payment": _schema(
        ("hire_id", LONG), ("payment_status", STR), ("award_status", STR),
        ("count_as_on_time", STR), ("last_payment_date", TS), ("paid_outside", STR),
        ("invoice_number", STR), ("invoice_added_date", TS), ("creation_date", TS),
        ("modified_date", TS)),
    "ledger_entry": _schema(
        ("entry_id", LONG), ("transaction_id", LONG), ("transaction_type_id", INT),
        ("submission_id", LONG), ("job_posting_id", LONG), ("revmod", INT),
        ("transaction_date", TS), ("account_id", LONG), ("account_company_id", LONG),
        ("account_type_code", STR), ("account_chart_type_id", INT),
        ("chart_lookup_id", INT), ("chart_display_flag", STR), ("amount", MONEY)),
    "contract": _schema(
        ("contract_id", LONG), ("source_party_id", LONG), ("target_party_id", LONG),
        ("start_date", TS), ("end_date", TS), ("commission_override", FRAC),
        ("creation_date", TS)),
    "conversion_rate": _schema(
        ("source_currency_code", STR), ("target_currency_code", STR),
        ("effective_date", TS), ("value", RATE)),
}

def _rows(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(_schema(*fields))


#: Further details of postings, parties and submissions as lists within a row, and the tree of
#: industries, job categories, counties and postal codes.
DETAIL_SCHEMAS: dict[str, T.StructType] = {
    "posting_detail": _schema(
        ("job_posting_id", LONG), ("full_locations", STR), ("countries", STR),
        ("years_experience", STR), ("initial_marketplace_date", TS),
        ("intake_sessions", _rows(("status", STR), ("session_date", TS)))),
    "party_detail": _schema(
        ("party_id", LONG), ("direct_hire_allowed_flag", STR), ("retained_allowed_flag", STR),
        ("contingent_allowed_flag", STR),
        ("referral_slots", _rows(("referrer_id", LONG), ("referral_code_used", STR))),
        ("addresses", _rows(
            ("address_id", LONG), ("address_type", STR), ("address_1", STR), ("address_2", STR),
            ("postal_code", STR), ("city", STR), ("state", STR), ("country", STR),
            ("created_by", LONG), ("creation_date", TS), ("modified_by", LONG), ("modified_date", TS))),
        ("country_groups", _rows(("group_name", STR), ("countries", T.ArrayType(STR)))),
        ("contract_vendors", _rows(
            ("vendor_id", LONG), ("allowed_flag", STR), ("vendor_active_flag", STR))),
        ("crm_company_id", LONG), ("crm_company_type", STR), ("crm_lifecycle_stage", STR),
        ("crm_owner_name", STR),
        ("crm_meetings", _rows(("activity_type", STR), ("meeting_start_time", TS)))),
    "submission_detail": _schema(
        ("submission_id", LONG),
        ("award_answers", _rows(
            ("award_question_id", LONG), ("question", STR), ("required", INT), ("answer", STR))),
        ("staffing_assignments", _rows(
            ("assignment_id", LONG), ("assignment_status", STR), ("active_flag", STR),
            ("hired_flag", STR), ("vendor_id", LONG), ("vendor_company_id", LONG),
            ("staffing_award_message_id", LONG), ("created_by", LONG), ("creation_date", TS),
            ("modified_by", LONG), ("modified_date", TS), ("business_unit", STR),
            ("hiring_manager_name", STR), ("hiring_manager_email", STR),
            ("hiring_manager_phone", STR), ("hiring_manager_role", STR),
            ("time_approver_name", STR), ("time_approver_email", STR), ("time_approver_phone", STR),
            ("contract_begin_date", TS), ("contract_end_date", TS), ("bill_rate_maximum", MONEY),
            ("pay_rate_maximum", MONEY), ("employee_type", STR), ("reference_id", STR)))),
    "classification": _schema(
        ("classification_id", LONG), ("kind", STR), ("code", STR), ("name", STR), ("parent_id", LONG),
        ("parent_code", STR), ("parent_name", STR), ("top_display_name", STR)),
}

#: Every table that can be read.
ALL_SCHEMAS: dict[str, T.StructType] = SCHEMAS | DETAIL_SCHEMAS

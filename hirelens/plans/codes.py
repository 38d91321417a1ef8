"""Business codes and label lists used by the reports.

Every list is matched exactly: case and spaces matter, and NULL matches nothing.
"""

# Submission statuses in stage order, with their stage number. The five hire
# statuses share the last stage.
STATUS_STAGES = {
    "Not Uploaded to ATS": 1,
    "Rejected by ATS": 2,
    "ATS Rejection Appeal": 3,
    "Unopened": 4,
    "Undecided": 5,
    "Awaiting Feedback": 6,
    "Agency Phone Interview": 7,
    "Sent to Employer": 8,
    "Phone Interview": 9,
    "In-Person Interview": 10,
    "Final Consideration": 11,
    "Offer Extended": 12,
    "Rejected": 13,
    "Withdrawn": 14,
    "Closed - No Hire": 15,
    "Hired": 16,
    "Hired And Paid": 16,
    "Hired Not Rejected": 16,
    "Award Bounty": 16,
    "Pending Placement": 16,
}

# Statuses a funnel report may show as a furthest stage.
REPORTABLE_STATUSES = (
    "Not Uploaded to ATS", "Unopened", "Undecided", "Awaiting Feedback",
    "Agency Phone Interview", "Sent to Employer", "Phone Interview",
    "In-Person Interview", "Final Consideration", "Offer Extended",
)
REPORTABLE_STAGES = {s: STATUS_STAGES[s] for s in REPORTABLE_STATUSES}

# Current statuses of a submission that is still in play.
ACTIVE_STATUSES = (
    "Not Uploaded to ATS", "ATS Rejection Appeal", "Unopened", "Undecided",
    "Awaiting Feedback", "Agency Phone Interview", "Sent to Employer", "Phone Interview",
    "In-Person Interview", "Final Consideration", "Offer Extended",
)

# Current statuses of a submission in an interview stage.
ACTIVE_INTERVIEW_STATUSES = (
    "Agency Phone Interview", "Sent to Employer", "Phone Interview",
    "In-Person Interview", "Final Consideration", "Offer Extended",
)

# History statuses counted as a phone interview and as an in-person interview.
PHONE_STATUSES = ("Agency Phone Interview", "Sent to Employer", "Phone Interview")
IN_PERSON_STATUSES = (
    "In-Person Interview", "Final Consideration", "Offer Extended", "Hired",
    "Hired And Paid", "Hired Not Rejected", "Award Bounty", "Pending Placement",
)

# Current statuses of a submission that led to a hire.
HIRED_STATUSES = ("Hired", "Hired And Paid", "Hired Not Rejected", "Award Bounty",
                  "Pending Placement")

# Statuses excluded from the opened and included in the rejected counts.
UNOPENED_STATUS = "Unopened"
NOT_OPENED_STATUSES = ("Unopened", "Withdrawn")
REJECTED_STATUSES = ("Rejected", "Rejected by ATS")

# Posting statuses that do not count as a live posting: draft, deleted draft, test.
DEAD_POSTING_STATUSES = ("DR", "DD", "TD")

# Posting workflow handlers for contract staffing, left out of the award report.
CONTRACT_HANDLERS = ("ContractPosting", "AtsManualContractPosting")
SPLIT_HANDLER = "SplitPosting"

# Ledger transaction types.
PLACEMENT_TYPES = (6, 24, 25, 26, 27, 29, 36, 40)
STANDARD_PLACEMENT = 6
SPLIT_PLACEMENT = 40
RETAINER_TYPE = 35
# Types whose employer-side lines make up an employer's spend on a submission.
SPEND_TYPES = (6, 12, 24, 25, 26, 27, 29, 30, 31, 32, 33, 36)
# Employer-side chart types: fee, adjustment, retainer.
EMPLOYER_CHART_TYPES = (1, 2, 4)
PLATFORM_CHART_TYPE = 10
PLATFORM_REVENUE_LOOKUP = 4200
EMPLOYER_LOOKUPS = (1100, 2200, 2300)

# Placement labels by transaction type (type 6 has three earlier rules).
PLACEMENT_LABELS = {
    24: "97% Quick Draw",
    25: "Special Contract",
    26: "Employer Gets Discount",
    27: "Multi-fill Deal",
    29: "Payout Override",
    36: "Retained",
    40: "Split",
    6: "Standard Terms",
}
NOT_PROCESSED_LABEL = "Not Processed Yet"
UNKNOWN_PLACEMENT_LABEL = "Unknown"

# Recruiter activation cut-offs of the two quick-draw programmes.
QUICK_DRAW_FULL_BEFORE = "2008-02-01"
QUICK_DRAW_FULL_SUBMITTED_AFTER = "2007-02-01"
QUICK_DRAW_REDUCED_FROM = "2008-02-01"
QUICK_DRAW_REDUCED_UNTIL = "2010-07-24"

# Placement labels recoded to a vendor type; others pass through.
VENDOR_TYPE_MAP = {
    "Special Contract": "Preferred",
    "Standard Terms": "Marketplace",
    "Multi-fill Deal": "Marketplace",
}

# Years of experience that a posting asks for, in ascending order.
EXPERIENCE_ORDER = {
    "Less than 1 year": 1, "1+ to 2 years": 2, "2+ to 5 years": 3, "5+ to 7 years": 4,
    "7+ to 10 years": 5, "10+ to 15 years": 6,
}

# Payment and award codes.
PAYMENT_LABELS = {"R": "Refunded", "U": "Unpaid"}
ADJUSTED_PAYMENT_LABELS = {"R": "Refunded", "U": "Unpaid", "PP": "Partial Payment"}
MIN_DUE_TERM_DAYS = 60

# Employer user source by the user's workflow handler; any other is STANDARD.
USER_SOURCE_LABELS = {
    "WorkableHiringManager": "WORKABLE",
    "ConnectHiringManager": "Connect Direct",
    "GreenhouseHiringManager": "Greenhouse",
}
DEFAULT_USER_SOURCE = "STANDARD"

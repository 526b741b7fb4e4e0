"""Business rules of the subsidy program, shared across jobs."""

from datetime import date

# Start date of the licence history, and therefore of every audit against effective licence terms.
HISTORY_START = date(2025, 1, 1)
FIRST_AUDITED_MONTH = f"{HISTORY_START:%Y-%m}"

# Columns expected to uniquely identify a row.
CLAIM_GRAIN = ("facility_id", "claim_month")
ENROLLMENT_GRAIN = ("facility_id", "enrollment_month", "age_band")

# Columns updated by a licence change.
LICENSE_TERMS = ("licensed_capacity", "license_status")

# Minimum number of months over capacity for a breach to count as persistent.
PERSISTENT_MONTHS = 3

# Monthly subsidy per child, from the youngest age band to the oldest.
RATE_CARD = {
    "Infant": 1100,
    "Toddler": 900,
    "Preschool": 700,
    "Kindergarten": 500,
    "School-Age": 300,
}

# The documented values of the coded columns.
CODE_LISTS = {
    "operator_type": ("Non-Profit", "Private", "Municipal", "School Board"),
    "license_status": ("Active", "Probation", "Expired"),
    "age_band": tuple(RATE_CARD),
    "claim_status": ("Approved", "Pending", "Rejected"),
    "result": ("Pass", "Conditional", "Fail"),
    "follow_up_required": ("Y", "N"),
}

# SQL predicates that flag a typed enrollment row as invalid.
ENROLLMENT_FAULTS = {
    "negative_enrolled": "enrolled_count < 0",
    "zero_enrolled": "enrolled_count = 0",
    "subsidized_over_enrolled": "subsidized_count > enrolled_count",
}
IS_IMPOSSIBLE = f"({' OR '.join(ENROLLMENT_FAULTS.values())}) IS TRUE"

IS_APPROVED = "claim_status = 'Approved'"
IS_CAPACITY_FINDING = "lower(trim(finding_summary)) <=> 'capacity exceeded'"

"""Table names for the star schema."""

DIM_DATE = "dim_date"
DIM_OPERATOR = "dim_operator"
DIM_FACILITY = "dim_facility"
DIM_AGE_BAND = "dim_age_band"
DIM_REGION = "dim_region"

FACT_CLAIMS = "fact_subsidy_claims"
FACT_ENROLLMENT = "fact_enrollment"
FACTS = (FACT_CLAIMS, FACT_ENROLLMENT)

# Every licence change merged so far, including no-ops, which can take effect when an earlier change arrives late.
LICENSE_CHANGE_LOG = "license_change_log"
LICENSE_CHANGES_QUARANTINE = "license_changes_set_aside"

# Key in ``marks`` for the claims bookmark and the version of the dimensions used by the last claims fact refresh.
FACT_CLAIMS_REFRESHED = "claims_fact_refreshed"

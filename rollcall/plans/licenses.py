"""Licence history: which capacity and status applied to an operator in a given month."""

from pyspark.sql import DataFrame

from rollcall.functions.dates import month_start
from rollcall.operators.history import build_versions, filter_month_start_versions
from rollcall.operators.joins import lookup_join
from rollcall.plans.cleaning import clean_operators
from rollcall.plans.program import HISTORY_START, LICENSE_TERMS
from rollcall.sources.landing import Landing


def build_operator_versions(
    operators: DataFrame, license_changes: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 licence history of cleaned operators, with one row per period of unchanged terms."""
    return build_versions(
        operators, license_changes, "operator_id", LICENSE_TERMS, HISTORY_START
    )


def license_history(landing: Landing) -> DataFrame:
    """Return the versioned licence terms of every registered operator, without other operator attributes."""
    terms = clean_operators(landing.operators).select("operator_id", *LICENSE_TERMS)
    return build_operator_versions(terms, landing.license_changes)


def join_effective_terms(
    monthly_df: DataFrame, versions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the operator version in effect on the first day of its month.

    Expects at most a few rows per operator_id and date_key. Renames licensed_capacity to capacity_in_force.
    Rows with no matching version are dropped unless ``how`` is "left".
    """
    effective_versions = filter_month_start_versions(versions).withColumnRenamed(
        "licensed_capacity", "capacity_in_force"
    )
    with_month_start = monthly_df.withColumn("month_start", month_start())
    joined = lookup_join(
        with_month_start,
        effective_versions,
        "operator_id",
        how,
        where="month_start BETWEEN valid_from AND valid_to",
        even=True,
    )
    return joined.drop("month_start")

"""Type casting and cleaning for the raw landing tables, shared by all jobs for consistent results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, is_month_sql
from rollcall.functions.numbers import as_amount, as_count
from rollcall.functions.text import normalized, title_case
from rollcall.operators.groups import latest_per_key
from rollcall.operators.joins import lookup_join
from rollcall.plans.program import FIRST_AUDITED_MONTH, IS_APPROVED


def typed_claims(claims: DataFrame) -> DataFrame:
    """Cast the claim measures and add date_key, which is null if the claim month is invalid."""
    return claims.withColumns(
        {
            "claimed_children": as_count("claimed_children"),
            "claim_amount": as_amount("claim_amount"),
            "date_key": as_date_key("claim_month"),
        }
    )


def typed_enrollment(enrollment: DataFrame) -> DataFrame:
    """Cast the enrollment counts and add date_key, which is null if the enrollment month is invalid."""
    return enrollment.withColumns(
        {
            "enrolled_count": as_count("enrolled_count"),
            "subsidized_count": as_count("subsidized_count"),
            "date_key": as_date_key("enrollment_month"),
        }
    )


def filter_within_history(df: DataFrame, month_col: str = "claim_month") -> DataFrame:
    """Keep rows whose month is valid and covered by licence history. The comparison is pushed down to the scan."""
    return df.filter(
        f"{month_col} >= '{FIRST_AUDITED_MONTH}' AND {is_month_sql(month_col)}"
    )


def approved_claims(claims: DataFrame) -> DataFrame:
    """Return the typed claims that count as funding: approved, and for a month covered by licence history."""
    return filter_within_history(typed_claims(claims)).filter(IS_APPROVED)


def current_claims(claims: DataFrame) -> DataFrame:
    """Return the latest raw row per claim by load time, breaking ties by the row whose text sorts last."""
    return latest_per_key(claims, ["claim_id"], ["_loaded_at"])


def map_regions(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace known misspellings in the normalized region column with their canonical names."""
    corrections = aliases.selectExpr("spelling AS region", "region AS corrected")
    mapped = lookup_join(df, corrections, "region", "left")
    return mapped.withColumn("region", F.coalesce("corrected", "region")).drop(
        "corrected"
    )


def clean_operators(
    operators: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Trim the operator name, cast the capacity and normalize the region, applying ``aliases`` if given."""
    cleaned = operators.select(
        "operator_id",
        F.expr("trim(operator_name) AS operator_name"),
        "operator_type",
        normalized("region").alias("region"),
        "license_number",
        "license_status",
        as_count("licensed_capacity").alias("licensed_capacity"),
    )
    return cleaned if aliases is None else map_regions(cleaned, aliases)


def clean_facilities(facilities: DataFrame, *extra_cols: str) -> DataFrame:
    """Trim the name, title-case the city and cast the room count of facilities or facility changes."""
    return facilities.select(
        "facility_id",
        "operator_id",
        F.expr("trim(facility_name) AS facility_name"),
        title_case("city").alias("city"),
        as_count("room_count").alias("room_count"),
        *extra_cols,
    )


def with_operator_id(
    df: DataFrame,
    facilities: DataFrame,
    *extra_cols: str,
    skew_from: DataFrame | None = None,
    even: bool = False,
) -> DataFrame:
    """Inner join to ``facilities`` to add operator_id, which may be null or missing from the operator register.

    ``extra_cols`` names additional columns of ``facilities`` to include in the same join.
    """
    facility_lookup = facilities.select("facility_id", "operator_id", *extra_cols)
    return lookup_join(
        df, facility_lookup, "facility_id", skew_from=skew_from, even=even
    )

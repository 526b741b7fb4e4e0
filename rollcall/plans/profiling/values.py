"""Checks for misspelled, invalid and unparseable values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date, as_date_key, date_form
from rollcall.functions.numbers import as_amount, as_count, is_numeric
from rollcall.functions.text import normalized
from rollcall.operators.checks import require_same_count
from rollcall.operators.groups import union_by_name, union_with_label
from rollcall.operators.profile import profile_in_bounded_tasks, value_counts
from rollcall.plans.cleaning import map_regions, typed_enrollment
from rollcall.plans.program import CODE_LISTS, ENROLLMENT_FAULTS
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS, FEEDS
from rollcall.storage.warehouse import Warehouse


@job
def region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operators by raw, normalized and mapped region, to show how many spelling variants there are."""
    landing = Landing(spark, data_dir)
    spelling_counts = landing.operators.groupBy(F.expr("region AS written")).count()
    cleaned = spelling_counts.withColumns(
        {"normalized": normalized("written"), "region": normalized("written")}
    )
    return (
        map_regions(cleaned, landing.region_aliases)
        .selectExpr(
            "stack(3, 'raw', written, 'normalized', normalized, 'mapped', region) AS (level, region)",
            "count",
        )
        .groupBy("level", "region")
        .agg(F.expr("sum(count) AS operators"))
    )


@job
def region_alias_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest known region for each spelling that the alias table does not cover.

    Suggestions are for manual review; the alias table is not modified. Spellings whose Levenshtein distance
    to every region exceeds ``max_distance`` are listed without a suggestion.
    """
    landing = Landing(spark, data_dir)
    aliases = landing.region_aliases
    known_spellings = aliases.selectExpr("explode(array(spelling, region)) AS spelling")
    # The manually maintained alias table has only a few regions and does not grow with the data.
    known_regions = aliases.agg(F.collect_set("region")).scalar()
    nearest_expr = "array_min(transform(known, region -> struct(levenshtein(spelling, region) AS distance, region)))"
    return (
        landing.operators.filter("region IS NOT NULL")
        .groupBy(normalized("region").alias("spelling"))
        .agg(F.expr("count(*) AS operators"))
        .join(known_spellings, "spelling", "left_anti")
        .withColumn("known", known_regions)
        .withColumn("nearest", F.expr(nearest_expr))
        .withColumn(
            "nearest",
            F.expr(f"if(nearest.distance <= {max_distance:d}, nearest, NULL)"),
        )
        .selectExpr(
            "spelling", "operators", "nearest.region AS suggestion", "nearest.distance"
        )
    )


@job
def capacity_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operators with and without a valid capacity, per source file and overall.

    Every audit compares against capacity, and the source file identifies which office to ask for it. The
    grand total row has a null source_file.
    """
    return (
        Landing(spark, data_dir)
        .operators.withColumns(
            {
                "capacity": as_count("licensed_capacity"),
                "source_file": F.col("_source_file"),
            }
        )
        .rollup("source_file")
        .agg(
            F.expr("count(*) AS total_operators"),
            F.expr("count(licensed_capacity) AS capacity_present"),
            F.expr("count_if(licensed_capacity IS NULL) AS capacity_missing"),
            F.expr("count(licensed_capacity) - count(capacity) AS capacity_unreadable"),
            F.expr("count_if(capacity <= 0) AS capacity_not_positive"),
        )
    )


@job
def value_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside their documented code lists, which a filter such as approved-only would miss.

    ``likely_value`` is the allowed value that differs only in case or leading and trailing spaces, if any.
    """

    def select_coded_columns(session: SparkSession) -> dict[str, DataFrame]:
        landing = Landing(session, data_dir)
        return {
            feed.table: landing.table(feed.table).select(*columns)
            for feed in FEEDS
            if (columns := [name for name in feed.columns if name in CODE_LISTS])
        }

    when_clauses = " ".join(
        f"WHEN column_name = '{name}' AND lower(trim(value)) = '{code.lower()}' THEN '{code}'"
        for name, codes in CODE_LISTS.items()
        for code in codes
    )
    return (
        profile_in_bounded_tasks(spark, select_coded_columns, value_counts)
        .withColumn("likely_value", F.expr(f"CASE {when_clauses} END"))
        .groupBy("column_name", F.expr("value AS raw_value"))
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("max(likely_value) AS likely_value"),
        )
        .filter("(raw_value = likely_value) IS NOT TRUE")
    )


@job
def impossible_enrollment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each enrollment row once per validation rule it violates, for correction at the source."""
    violation_exprs = ", ".join(
        f"if({rule}, '{issue}', NULL)" for issue, rule in ENROLLMENT_FAULTS.items()
    )
    return (
        typed_enrollment(Landing(spark, data_dir).enrollment)
        .selectExpr(
            "enrollment_id",
            f"explode(array({violation_exprs})) AS issue",
            "facility_id",
            "enrollment_month",
            "enrolled_count",
            "subsidized_count",
            "_source_file AS source_file",
        )
        .filter("issue IS NOT NULL")
    )


@job
def non_numeric_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims with a non-numeric amount, along with the cleaned amount if it can be parsed as currency."""
    claims = Landing(spark, data_dir).claims
    return claims.filter(~is_numeric("claim_amount")).select(
        "claim_id",
        "claim_amount",
        F.expr("_source_file AS source_file"),
        as_amount("claim_amount").alias("cleaned_amount"),
    )


@job
def mixed_date_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date string of every landing row and identify its source format."""
    landing = Landing(spark, data_dir)
    raw_dates = {
        feed.table: landing.table(feed.table)
        .select(feed.id_column, feed.date_column)
        .toDF("record_id", "raw_value")
        for feed in FEEDS
    }
    detected_format = (
        F.when(F.isnull("raw_value"), "missing")
        .when(F.isnull("parsed_date"), "unreadable")
        .otherwise(date_form("raw_value"))
    )
    return (
        union_with_label("table_name", raw_dates)
        .withColumn("parsed_date", as_date("raw_value"))
        .select(
            "table_name",
            "record_id",
            "raw_value",
            detected_format.alias("date_form"),
            "parsed_date",
        )
    )


def cast_claims(claims: DataFrame) -> DataFrame:
    """Cast claims to their target types, adding failed_columns, outcome and a ``raw`` struct of the source text."""
    casts = {
        "claim_month": F.when(
            as_date_key("claim_month").isNotNull(), F.col("claim_month")
        ),
        "claimed_children": as_count("claimed_children"),
        "claim_amount": as_amount("claim_amount"),
        "submitted_date": as_date("submitted_date"),
    }
    failure_exprs = ", ".join(
        f"if({name} IS NULL AND raw.{name} IS NOT NULL, '{name}', NULL)"
        for name in casts
    )
    outcome_expr = """
        CASE WHEN failed_columns IS NOT NULL THEN 'uncastable'
             WHEN facility_id IS NULL OR claim_month IS NULL OR claimed_children IS NULL THEN 'incomplete'
             ELSE 'typed' END"""
    return (
        claims.select(
            *CLAIMS.columns,
            F.expr("_source_file AS source_file"),
            F.struct(*CLAIMS.columns).alias("raw"),
        )
        .withColumns(casts)
        .withColumn(
            "failed_columns", F.expr(f"nullif(concat_ws(',', {failure_exprs}), '')")
        )
        .withColumn("outcome", F.expr(outcome_expr))
    )


@job
def typed_claims_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast the raw claims, and quarantine those that fail to cast or lack fields required by the audit.

    Writes valid rows to ``typed_claims`` and rejected rows, with their raw text and rejection reason, to
    ``typed_claims_quarantine``. Returns the union of both tables.
    """
    claims = Landing(spark, data_dir).claims
    cast_df = cast_claims(claims).withColumn(
        "raw", F.expr("if(outcome = 'typed', NULL, raw)")
    )
    columns_by_table = {
        "typed_claims_quarantine": cast_df.columns,
        "typed_claims": cast_df.drop("raw", "failed_columns").columns,
    }
    with Warehouse(spark, out_dir).transaction("CAST claims") as tx:
        tx.replace_split(
            cast_df,
            F.expr("if(outcome = 'typed', 'typed_claims', 'typed_claims_quarantine')"),
            columns_by_table,
        )
        written_df = union_by_name(tx.read(table) for table in columns_by_table).drop(
            "raw"
        )
        require_same_count("typed and quarantined claims", claims, written_df)
    return written_df

"""Size, date coverage and recent loads of the landing tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import timestamp_ntz_lit
from rollcall.functions.numbers import ratio
from rollcall.operators.groups import union_by_name, union_with_label
from rollcall.operators.profile import profile_in_bounded_tasks, profile_text_columns
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import FEEDS
from rollcall.storage.files import list_files


@job
def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, source file count and storage size of each landing table."""
    landing = Landing(spark, data_dir)

    def compute_stats(table: str) -> DataFrame:
        source_counts = landing.table(table).groupBy("_source_file").count()
        file_sizes = list_files(spark, landing.paths(table)).select("length")
        return union_by_name([source_counts, file_sizes]).selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "count(_source_file) AS source_files",
            "coalesce(sum(length), 0) AS bytes",
        )

    table_stats = union_with_label(
        "table_name", {feed.table: compute_stats(feed.table) for feed in FEEDS}
    )
    return table_stats.withColumn("kb", ratio("bytes", "1024", "decimal(18,1)"))


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw text of every business column: missing and distinct values, padding and min/max."""

    def select_business_columns(session: SparkSession) -> dict[str, DataFrame]:
        landing = Landing(session, data_dir)
        return {
            feed.table: landing.table(feed.table).select(*feed.columns)
            for feed in FEEDS
        }

    return profile_in_bounded_tasks(
        spark, select_business_columns, profile_text_columns
    )


@job
def claim_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month range and the number of facilities that the claims cover.

    Months are compared as strings, so that a malformed value shows up as the first or last month.
    """
    claims = Landing(spark, data_dir).claims
    stacked = claims.selectExpr(
        "stack(2, claim_month, NULL, NULL, facility_id) AS (claim_month, facility_id)"
    )
    return stacked.distinct().selectExpr(
        "min(claim_month) AS first_month",
        "max(claim_month) AS last_month",
        "count(claim_month) AS distinct_months",
        "count(facility_id) AS facilities_claiming",
    )


def _resolve_window_end(
    df: DataFrame, timestamp_column: str, as_of: datetime | None
) -> datetime:
    """Return ``as_of`` or the latest timestamp in the data, so that a report does not depend on when it is run."""
    return as_of or df.agg(F.max(timestamp_column)).first()[0] or datetime.max


@job
def recent_loads(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, hours: float = 3
) -> DataFrame:
    """List the source files loaded in the ``hours`` up to ``as_of``, which defaults to the latest load time."""
    landing = Landing(spark, data_dir)
    lineage = union_with_label(
        "table_name",
        {
            feed.table: landing.table(feed.table).select("_source_file", "_loaded_at")
            for feed in FEEDS
        },
    )
    end = _resolve_window_end(lineage, "_loaded_at", as_of)
    return (
        lineage.filter(
            F.col("_loaded_at").between(
                timestamp_ntz_lit(end - timedelta(hours=hours)), timestamp_ntz_lit(end)
            )
        )
        .groupBy("table_name", F.expr("_source_file AS source_file"))
        .agg(
            F.expr("count(*) AS row_count"), F.expr("max(_loaded_at) AS last_load_time")
        )
    )


@job
def rolling_usage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    price_per_credit: float = 4.0,
) -> DataFrame:
    """Sum credit usage in ``events`` by event type over trailing 7-day and 1-day windows, with the 7-day cost."""
    events = Landing(spark, data_dir).table("events")
    end = _resolve_window_end(events, "ts", as_of)
    credits = F.expr("if(abs(value) < double('inf'), value, NULL)")
    in_last_day = F.col("ts") >= timestamp_ntz_lit(end - timedelta(days=1))
    return (
        events.filter(
            F.col("ts").between(
                timestamp_ntz_lit(end - timedelta(days=7)), timestamp_ntz_lit(end)
            )
        )
        .groupBy("event_type")
        .agg(
            F.round(F.sum(credits), 4).alias("credits_7d"),
            F.round(F.sum(F.when(in_last_day, credits)), 4).alias("credits_1d"),
            F.round(F.sum(credits) * price_per_credit, 2).alias("cost_7d"),
        )
    )

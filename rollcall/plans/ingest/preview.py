"""Preview and validate staged files before loading. These jobs never write to a landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.groups import latest_per_key, top_per_group
from rollcall.plans.ingest.ledger import UPLOAD_ORDER
from rollcall.registry import job
from rollcall.sources.csv_format import (
    CsvFormat,
    split_file_contents,
    with_errors,
    with_fields,
    strip_carriage_return_sql,
)
from rollcall.sources.schemas import CLAIMS, FEEDS, OPERATORS, feed_named
from rollcall.sources.stage import (
    Stage,
    filter_by_path,
    filter_by_feeds,
    open_stage,
    read_uploads_table,
)


@job
def stage_catalog(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the latest upload of each staged file name, with sizes and timestamps, and flag empty files."""
    stage = open_stage(spark, source_dir, out_dir, feeds=None)
    latest_df = latest_per_key(
        stage.catalog(), ["file_name"], UPLOAD_ORDER, F.expr("count(*) AS uploads")
    )
    sizes_df = stage.listing().select("stored_name", "stored_bytes")
    return (
        latest_df.drop("stored_bytes")
        .join(sizes_df, "stored_name", "left")
        .selectExpr(
            "file_name",
            "file_id",
            "feed",
            "last_modified",
            "uploads",
            "text_bytes",
            "text_bytes <=> 0 AS is_empty",
            "endswith(file_name, '.gz') AS is_compressed",
            "coalesce(stored_bytes, 0) AS stored_bytes",
        )
    )


@job
def stage_peek(
    spark: SparkSession,
    source_dir: str,
    records: int = 10,
    feed: str = OPERATORS.name,
    positions: tuple[int, ...] = (1, 2, 3, 4, 7),
    path: str | None = None,
    separator: str = ",",
    header_lines: int = 1,
) -> DataFrame:
    """Preview the first records of each upload of a feed by column position, including malformed records.

    If set, ``path`` selects the files at or under it instead, regardless of feed, and supports ``*`` wildcards.
    Fields are named after the feed's columns, or by position if they fall outside its schema.
    """
    feed_spec = feed_named(feed)
    csv_format = CsvFormat(separator, header_lines=header_lines)

    def filter_uploads(df: DataFrame) -> DataFrame:
        return (
            filter_by_feeds(df, [feed_spec])
            if path is None
            else filter_by_path(df, path)
        )

    if (uploads_df := read_uploads_table(spark, source_dir, None)) is None:
        stage = Stage(spark, source_dir)
        lines_df = stage.first_lines(
            filter_uploads(stage.catalog()), records, feed_spec, csv_format
        )
    else:
        lines_df = split_file_contents(
            filter_uploads(uploads_df), feed_spec.multiline, csv_format
        )
    preview_df = top_per_group(
        lines_df.filter(csv_format.is_record),
        ["file_id"],
        ["line_number"],
        records,
        "record_number",
    )
    names_by_position = dict(enumerate(feed_spec.columns, 1))
    selected_fields = {
        names_by_position.get(position, f"field_{position}"): position
        for position in positions
    }
    return with_fields(preview_df, selected_fields, csv_format).select(
        "file_id", "record_number", *selected_fields
    )


@job
def header_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect schema drift that a positional load would miss: renamed, moved, extra and missing columns.

    Returns one row for each position at which a file's header differs from its feed's columns,
    ignoring case and leading or trailing spaces.
    """
    uploads_df = read_uploads_table(spark, source_dir, FEEDS)
    if uploads_df is None:
        stage = Stage(spark, source_dir)
        # Every feed has a single-line header, so the claims feed's read settings work for all of them.
        headers_df = stage.first_lines(stage.catalog(FEEDS), 0, CLAIMS).filter(
            "line_number = 1"
        )
    else:
        first_line_sql = strip_carriage_return_sql(r"substring_index(content, '\n', 1)")
        headers_df = uploads_df.filter("content <> ''").withColumn(
            "record", F.expr(first_line_sql)
        )

    names_by_feed_sql = " ".join(
        f"WHEN '{feed.name}' THEN array{feed.columns}" for feed in FEEDS
    )
    drift_sql = """
        CASE WHEN found_name IS NULL THEN 'missing'
             WHEN expected_name IS NULL THEN 'extra'
             WHEN array_contains(names, lower(trim(found_name))) THEN 'moved'
             ELSE 'renamed' END"""
    return (
        headers_df.selectExpr(
            "file_id",
            "file_name",
            f"CASE feed {names_by_feed_sql} END AS names",
            "record",
        )
        .selectExpr("*", "split(record, ',') AS pieces")
        .selectExpr("*", "posexplode(arrays_zip(names, pieces)) AS (at, pair)")
        .selectExpr(
            "*",
            "at + 1 AS field_number",
            "pair.names AS expected_name",
            "pair.pieces AS found_name",
        )
        .filter("NOT lower(trim(found_name)) <=> expected_name")
        .selectExpr(
            "file_id",
            "field_number",
            "file_name",
            "expected_name",
            "found_name",
            f"{drift_sql} AS drift",
        )
    )


@job
def reject_inspection(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the load of all feeds and return each malformed record with its file, line and raw text."""
    stage = open_stage(spark, source_dir, out_dir, FEEDS)
    return (
        with_errors(stage.select(stage.catalog(FEEDS)).lines())
        .filter("error_message IS NOT NULL")
        .selectExpr(
            "file_id",
            "line_number",
            "file_name",
            "feed",
            "expected_fields",
            "found_fields",
            "record AS rejected_record",
            "error_message",
        )
    )

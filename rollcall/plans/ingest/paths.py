"""Load any staged file or directory into a target table, for data that matches none of the five feeds.

Path loads share the ledger, quarantine and history tables with all other loads. A file processed by one load
is skipped by later ones, as are unchanged re-uploads.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.plans.ingest.ledger import LEDGER
from rollcall.plans.ingest.loader import (
    HISTORY,
    QUARANTINE,
    load,
    record_unmatched_uploads,
)
from rollcall.plans.ingest.policies import LoadOptions
from rollcall.registry import job
from rollcall.sources.csv_format import FEED_FORMAT, NULL_TOKENS, CsvFormat
from rollcall.sources.schemas import CLAIMS, FEEDS, OPERATORS, Feed
from rollcall.sources.stage import Stage, filter_by_path, open_stage
from rollcall.storage.warehouse import Warehouse


@dataclass(frozen=True)
class PathLoad:
    """The feed and CSV format used to load the files at or under ``path``, which supports ``*`` wildcards."""

    path: str
    feed: Feed
    csv: CsvFormat = FEED_FORMAT


# Some offices send claims as semicolon-delimited spreadsheet exports. Those files must be loaded first.
_QUARTERLY_LOADS = (
    PathLoad(
        "subsidy_claims/*_sheet*",
        replace(CLAIMS, name="claim_sheets", target="claims_2026"),
        CsvFormat(";"),
    ),
    PathLoad(
        "subsidy_claims", replace(CLAIMS, name="claim_files", target="claims_2026")
    ),
    PathLoad(
        "operators",
        Feed(
            "capacities",
            (
                "operator_id",
                "operator_name",
                "operator_type",
                "region",
                "licensed_capacity",
            ),
            multiline=True,
            target="operator_capacity",
            picked=(1, 2, 3, 4, 7),
            field_count=OPERATORS.width,
        ),
    ),
)


def load_paths(
    stage: Stage,
    warehouse: Warehouse,
    statements: Sequence[PathLoad],
    on_error: str = "CONTINUE",
) -> None:
    """Run the load statements in order, then record files never matched by any load in the history table."""
    catalog_df = stage.catalog()
    for statement in statements:
        files_df = filter_by_path(catalog_df, statement.path).withColumn(
            "feed", F.lit(statement.feed.name)
        )
        load(
            stage,
            warehouse,
            LoadOptions(
                (statement.feed,), on_error, memory_days=None, csv=statement.csv
            ),
            files_df,
        )
    record_unmatched_uploads(warehouse, catalog_df)


@job
def load_path(
    spark: SparkSession,
    stage_dir: str,
    path: str,
    warehouse_dir: str,
    table: str,
    columns: tuple[str, ...] = (),
    positions: tuple[int, ...] = (),
    field_count: int | None = None,
    separator: str = ",",
    quote: str = '"',
    header_lines: int = 1,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    multiline: bool = False,
    on_error: str = "CONTINUE",
) -> DataFrame:
    """Append a staged file, directory or wildcard match to ``table``, using a custom CSV format.

    ``columns`` names the fields at the 1-based ``positions``; either may be omitted. A record is malformed
    unless it has ``field_count`` fields, which defaults to the last position. With ``multiline``, quoted
    fields may contain line breaks. Returns the load history of the files matching ``path``.
    """
    column_names = tuple(columns or (f"field_{position}" for position in positions))
    if not column_names or not all(
        name.isascii() and name.isidentifier() for name in (table, *column_names)
    ):
        raise ValueError(
            "give columns or positions, and name tables and columns with letters, digits and underscores"
        )
    feed = Feed(
        table,
        column_names,
        multiline=multiline,
        target=table,
        picked=tuple(positions),
        field_count=field_count,
    )
    statement = PathLoad(
        path, feed, CsvFormat(separator, quote, header_lines, tuple(null_tokens))
    )
    warehouse = Warehouse(spark, warehouse_dir)
    load_paths(Stage(spark, stage_dir), warehouse, [statement], on_error)
    audit_cols = (
        "row_parsed",
        "row_count",
        "error_count",
        "first_error_line",
        "first_error_message",
    )
    return filter_by_path(warehouse.read(HISTORY), path).select(
        "file_name", "table_name", "status", *audit_cols
    )


@job
def stage_path_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a quarterly stage directory in three path-based statements and report every record and file.

    1. Load semicolon-delimited claims spreadsheets into ``claims_2026``.
    2. Load all remaining claims into the same table.
    3. Load five fields of the operator extracts into ``operator_capacity``.

    Returns loaded records with their fields, rejected records with the line and character position of the
    error, and files that matched no statement.
    """
    warehouse = Warehouse(spark, out_dir)
    stage = open_stage(
        spark, source_dir, warehouse.folder.path, FEEDS, in_subfolders=True
    )
    load_paths(stage, warehouse, _QUARTERLY_LOADS)
    snapshot = warehouse.snapshot()
    feeds = [statement.feed for statement in _QUARTERLY_LOADS]
    field_cols = [
        f"field_{position}"
        for position in range(1, max(len(feed.columns) for feed in feeds) + 1)
    ]
    loaded_dfs = (
        snapshot.read(table).selectExpr(
            "_file_id AS file_id",
            "'loaded' AS outcome",
            *map("{} AS {}".format, columns, field_cols),
        )
        for table, columns in {feed.table: feed.columns for feed in feeds}.items()
    )
    rejected_df = snapshot.read(QUARANTINE).selectExpr(
        "file_id", "'rejected' AS outcome", "line_number", "error_character"
    )
    statement_number = (
        F.array_position(F.lit([feed.name for feed in feeds]), F.col("feed"))
        .cast("int")
        .alias("statement_number")
    )
    matched_df = (
        snapshot.read(HISTORY)
        .select("file_id", statement_number, "table_name")
        .filter("statement_number > 0")
    )
    unmatched_df = (
        snapshot.read(HISTORY)
        .filter("status = 'UNMATCHED'")
        .join(snapshot.read(LEDGER), "file_id", "left_anti")
    )
    records_df = lookup_join(
        union_by_name([*loaded_dfs, rejected_df]), matched_df, "file_id"
    )
    return union_by_name(
        [records_df, unmatched_df.selectExpr("file_id", "'unmatched' AS outcome")]
    ).select(
        *matched_df.columns, "outcome", *field_cols, "line_number", "error_character"
    )

"""Explicit schemas for all inputs. Schemas are never inferred from the data."""

from dataclasses import dataclass

from rollcall.storage.columns import Schema, text_columns

LINEAGE: Schema = {"_loaded_at": "timestamp_ntz", "_source_file": "string"}
# A loaded row's exact source position, stored alongside its lineage. Newer records sort last by these columns.
RECORD_POSITION: Schema = {
    "_uploaded_at": "timestamp_ntz",
    "_file_id": "bigint",
    "_line_number": "bigint",
}


@dataclass(frozen=True)
class Feed:
    """A type of source file delivered by the offices, and the landing table that stores its fields as strings.

    In a ``multiline`` feed, quoted fields may contain line breaks. A ``register`` is delivered as successive
    extracts, in which each record supersedes earlier records with the same id.

    By default the columns map to all fields of a record, in order, and the table is named after the feed.
    To override this, set ``picked`` to each column's 1-based field position, ``field_count`` to the number
    of fields per record, and ``target`` to the table name.
    """

    name: str
    columns: tuple[str, ...]
    date_column: str | None = None
    multiline: bool = False
    register: bool = False
    target: str | None = None
    picked: tuple[int, ...] = ()
    field_count: int | None = None

    @property
    def table(self) -> str:
        return self.target or f"raw_{self.name}"

    @property
    def positions(self) -> dict[str, int]:
        return dict(
            zip(
                self.columns,
                self.picked or range(1, len(self.columns) + 1),
                strict=True,
            )
        )

    @property
    def width(self) -> int:
        return self.field_count or max(self.positions.values())

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> Schema:
        return text_columns(*self.columns) | LINEAGE


# Each feed's columns are listed in source file order.
OPERATORS = Feed(
    "operators",
    (
        "operator_id",
        "operator_name",
        "operator_type",
        "region",
        "license_number",
        "license_status",
        "licensed_capacity",
        "license_start_date",
        "contact_email",
    ),
    date_column="license_start_date",
    multiline=True,
    register=True,
)
FACILITIES = Feed(
    "facilities",
    (
        "facility_id",
        "operator_id",
        "facility_name",
        "street_address",
        "city",
        "postal_code",
        "room_count",
        "opened_date",
    ),
    date_column="opened_date",
    multiline=True,
    register=True,
)
ENROLLMENT = Feed(
    "enrollment",
    (
        "enrollment_id",
        "facility_id",
        "enrollment_month",
        "age_band",
        "enrolled_count",
        "subsidized_count",
        "record_created",
    ),
    date_column="record_created",
)
CLAIMS = Feed(
    "subsidy_claims",
    (
        "claim_id",
        "facility_id",
        "claim_month",
        "claimed_children",
        "claim_amount",
        "submitted_date",
        "claim_status",
    ),
    date_column="submitted_date",
)
INSPECTIONS = Feed(
    "inspections",
    (
        "inspection_id",
        "operator_id",
        "inspection_date",
        "inspector_id",
        "result",
        "finding_summary",
        "follow_up_required",
    ),
    date_column="inspection_date",
    multiline=True,
    register=True,
)
FEEDS = (OPERATORS, FACILITIES, ENROLLMENT, CLAIMS, INSPECTIONS)

INPUT_SCHEMAS: dict[str, Schema] = {
    **{feed.table: feed.schema for feed in FEEDS},
    "license_changes": {
        "change_id": "bigint",
        "operator_id": "string",
        "effective_date": "date",
        "licensed_capacity": "int",
        "license_status": "string",
        "received_at": "timestamp_ntz",
    },
    "facility_changes": {
        "change_id": "bigint",
        **text_columns(
            "facility_id", "operator_id", "facility_name", "city", "room_count"
        ),
        "received_at": "timestamp_ntz",
    },
    "region_aliases": text_columns("spelling", "region"),
    "stage_files": {
        "file_id": "bigint",
        **text_columns("file_name", "feed"),
        "last_modified": "timestamp_ntz",
        "content": "string",
    },
    "events": {"ts": "timestamp_ntz", "event_type": "string", "value": "double"},
}


def feed_named(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise ValueError(
        f"unknown feed {name!r}; the feeds are {', '.join(feed.name for feed in FEEDS)}"
    )

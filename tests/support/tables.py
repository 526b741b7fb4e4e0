"""Builders for small input tables, defined row by row. All names, addresses and figures are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollcall.sources.schemas import CLAIMS, FEEDS, INPUT_SCHEMAS, Feed

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LINEAGE_DEFAULTS = {
    "_loaded_at": datetime(2025, 12, 1),
    "_source_file": "delivery.csv",
}
_id_counter = count(1)

FIRST_UPLOAD = datetime(2026, 2, 1)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in INPUT_SCHEMAS[name].items()
        }
    )
    defaults = _LINEAGE_DEFAULTS if name in (feed.table for feed in FEEDS) else {}
    return pa.Table.from_pylist([defaults | row for row in rows], schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table, empty unless rows are given. Omitted columns are null unless a lineage default applies."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def operator(operator_id: str, capacity: object = 50, **columns) -> dict:
    capacity = None if capacity is None else str(capacity)
    return {
        "operator_id": operator_id,
        "licensed_capacity": capacity,
        "license_status": "Active",
    } | columns


def facility(facility_id: str, operator_id: str | None, **columns) -> dict:
    return {"facility_id": facility_id, "operator_id": operator_id} | columns


def claim(
    facility_id: str | None,
    month: str | None,
    child_count: object,
    amount: object = None,
    **columns,
) -> dict:
    return {
        "claim_id": f"C{next(_id_counter):06d}",
        "facility_id": facility_id,
        "claim_month": month,
        "claimed_children": None if child_count is None else str(child_count),
        "claim_amount": None if amount is None else str(amount),
        "claim_status": "Approved",
    } | columns


def enrolled(
    facility_id: str | None,
    month: str | None,
    age_band: str,
    child_count: object,
    **columns,
) -> dict:
    return {
        "enrollment_id": f"E{next(_id_counter):06d}",
        "facility_id": facility_id,
        "enrollment_month": month,
        "age_band": age_band,
        "enrolled_count": str(child_count),
        "subsidized_count": str(child_count),
    } | columns


def license_change(
    change_id: int,
    operator_id: str,
    effective_date: str,
    capacity: int | None,
    **columns,
) -> dict:
    return {
        "change_id": change_id,
        "operator_id": operator_id,
        "effective_date": date.fromisoformat(effective_date),
        "licensed_capacity": capacity,
        "license_status": "Active",
        "received_at": datetime(2025, 1, 1) + timedelta(days=change_id),
    } | columns


def csv_text(feed: Feed, *records: str) -> str:
    return "".join(f"{line}\n" for line in (",".join(feed.columns), *records))


def operator_line(operator_id: str, capacity: int) -> str:
    return f"{operator_id},Oak House,Private,North,L-1,Active,{capacity},2020-01-01,desk@care.example"


def facility_line(facility_id: str, operator_id: str) -> str:
    return f"{facility_id},{operator_id},Oak Annex,1 Elm Row,Tarn,A1,3,2020-01-01"


def claim_line(
    claim_id: str,
    child_count: int = 10,
    facility_id: str = "F1",
    month: str = "2026-01",
) -> str:
    return f"{claim_id},{facility_id},{month},{child_count},100.00,2026-02-01,Approved"


def upload(
    file_id: int,
    file_name: str,
    *records: str,
    feed: Feed = CLAIMS,
    day: float | None = None,
) -> dict:
    """Build an upload with a valid header, dated ``day`` (default: ``file_id``) days after ``FIRST_UPLOAD``."""
    return {
        "file_id": file_id,
        "file_name": file_name,
        "feed": feed.name,
        "last_modified": FIRST_UPLOAD + timedelta(days=file_id if day is None else day),
        "content": csv_text(feed, *records),
    }

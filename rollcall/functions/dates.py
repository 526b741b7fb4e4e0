"""Month and date expressions. A month is represented by its ``date_key``, the integer YYYYMM.

Nothing here depends on the session's time zone or locale.
"""

import re
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID_MONTH = "(?!0000)[0-9]{4}-(0[1-9]|1[0-2])"

# Date formats used by the source offices.
DATE_FORMATS = ("YYYY-MM-DD", "MM/DD/YYYY", "YYYY/MM/DD", "DD-MM-YYYY")


def is_month_sql(column: str) -> str:
    """Return a SQL predicate that matches strict YYYY-MM months, at a third of the cost of ``as_date_key``."""
    return rf"{column} RLIKE r'^{_VALID_MONTH}\z'"


def as_date_key(column: str) -> Column:
    """Parse a strict YYYY-MM string into a date key. Any other value becomes null."""
    return F.expr(
        f"CASE WHEN {is_month_sql(column)} THEN int(replace({column}, '-')) END"
    )


def month_to_key(month: str) -> int | None:
    """Parse a Python string into a date key, using the same rules as ``as_date_key``."""
    return int(month.replace("-", "")) if re.fullmatch(_VALID_MONTH, month) else None


def to_date_key(column: str) -> Column:
    """Return the date key for the month of a date or timestamp."""
    return F.expr(f"year({column}) * 100 + month({column})")


def month_start(date_key: str = "date_key") -> Column:
    """Return the first day of the month."""
    return F.expr(f"make_date(int({date_key} DIV 100), {date_key} % 100, 1)")


def month_index(date_key: str = "date_key") -> Column:
    """Return a sequential month number, so that December and the next January differ by one."""
    return F.expr(f"int({date_key} DIV 100) * 12 + {date_key} % 100")


def month_label(date_key: str = "date_key") -> Column:
    """Format a date key as a month, e.g. '2025-07'."""
    return F.expr(
        f"lpad(string({date_key} DIV 100), 4, '0') || '-' || lpad(string({date_key} % 100), 2, '0')"
    )


def quarter_label(date_key: str = "date_key") -> Column:
    """Format a date key as a calendar quarter, e.g. '2025-Q3'."""
    return F.expr(
        f"lpad(string({date_key} DIV 100), 4, '0') || '-Q' || string(({date_key} % 100 + 2) DIV 3)"
    )


def _date_format_case_sql(column: str, then_sql: Callable[[str], str]) -> str:
    """Build a SQL CASE that returns ``then_sql(fmt)`` for the matching format, detected by its first separator."""
    patterns = "|".join(DATE_FORMATS).replace("YYYY", "(?!0000)[0-9]{4}")
    patterns = re.sub("MM|DD", "[0-9]{2}", patterns)
    cases = []
    for fmt in DATE_FORMATS:
        separator = re.search("[-/]", fmt)
        cases.append(
            f"WHEN substr(trim({column}), {separator.end()}, 1) = '{separator[0]}' THEN {then_sql(fmt)}"
        )
    return rf"CASE WHEN {column} RLIKE r'^ *+(?:{patterns}) *+\z' THEN CASE {' '.join(cases)} END END"


def date_form(column: str) -> Column:
    """Return the entry of ``DATE_FORMATS`` that the string matches, whether or not the date is valid."""
    return F.expr(_date_format_case_sql(column, lambda fmt: f"'{fmt}'"))


def as_date(column: str) -> Column:
    """Parse a date in one of ``DATE_FORMATS``, or return null. Day and month are never swapped."""

    def to_iso_sql(fmt: str) -> str:
        parts = (
            f"substr(trim({column}), {fmt.index(part) + 1}, {len(part)})"
            for part in ("YYYY", "MM", "DD")
        )
        return column if fmt == "YYYY-MM-DD" else f"concat_ws('-', {', '.join(parts)})"

    return F.expr(f"try_cast({_date_format_case_sql(column, to_iso_sql)} AS date)")


def timestamp_ntz_lit(value: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal that can be compared with the lineage columns."""
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the lineage columns."""
    return datetime.now(UTC).replace(tzinfo=None)

"""Data integrity checks that fail a job before it commits invalid data."""

from pyspark.sql import DataFrame

from rollcall.parallel import run_concurrently


class IntegrityError(RuntimeError):
    """Raised when rows are missing, duplicated or inconsistent."""


def require_same_count(what: str, source: DataFrame, stored: DataFrame) -> None:
    """Raise ``IntegrityError`` if the source and stored row counts differ."""
    expected, actual = run_concurrently(source.sparkSession, source.count, stored.count)
    if expected != actual:
        raise IntegrityError(f"{what}: expected {expected} rows, found {actual}")


def require_none(what: str, offenders: DataFrame) -> None:
    """Raise ``IntegrityError`` if ``offenders`` is not empty, reporting the row count and the first row."""
    if first_row := offenders.orderBy(*offenders.columns).first():
        raise IntegrityError(
            f"{what}: {offenders.count()} found, such as {first_row.asDict()}"
        )

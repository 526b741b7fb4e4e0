"""Load options, and policies for handling errors and re-uploads."""

import re
from dataclasses import dataclass
from enum import StrEnum

from rollcall.sources.csv_format import FEED_FORMAT, CsvFormat
from rollcall.sources.schemas import FEEDS, Feed

LEDGER_RETENTION_DAYS = 64


@dataclass(frozen=True)
class OnError:
    """Error policy that determines when invalid records cause entire files to be rejected.

    ``too_broken`` is a SQL predicate on a file's error_count and row_parsed. A matching file is
    rejected, along with every file that has the same values in the ``statement`` columns, if any are set.
    """

    name: str
    too_broken: str
    statement: tuple[str, ...] = ()

    @classmethod
    def named(cls, name: str) -> "OnError":
        """Return the error policy with the given name.

        CONTINUE         load the valid records of every file and quarantine the rest
        SKIP_FILE        reject a file with any invalid record
        SKIP_FILE_<n>    reject a file with n or more invalid records
        SKIP_FILE_<n>%   reject a file in which more than n percent of the records are invalid
        ABORT_STATEMENT  on any invalid record, reject all of the feed's files in this load
        ABORT_DAY        on any invalid record, reject the feed's files uploaded on the same day
        """
        if name == "CONTINUE":
            return cls(name, "false")
        if name == "SKIP_FILE":
            return cls(name, "error_count > 0")
        if match := re.fullmatch(r"SKIP_FILE_([1-9][0-9]*)", name):
            return cls(name, f"error_count >= {match[1]}")
        if match := re.fullmatch(r"SKIP_FILE_([0-9]+(?:\.[0-9]+)?)%", name):
            return cls(name, f"100 * error_count > {match[1]} * row_parsed")
        if name == "ABORT_STATEMENT":
            return cls(name, "error_count > 0", ("feed",))
        if name == "ABORT_DAY":
            return cls(name, "error_count > 0", ("feed", "upload_date"))
        raise ValueError(f"unknown error policy {name!r}")


class ResendPolicy(StrEnum):
    """How to handle an upload with a previously seen file name.

    REPLACE keeps the rows of the latest upload per file name that passes the error policy, so a
    rejected re-upload never removes rows loaded from an earlier valid file.
    """

    SKIP_UNCHANGED = "skip_unchanged"
    LOAD_AGAIN = "load_again"
    REPLACE = "replace"


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    ``memory_days`` is the deduplication window for unchanged re-uploads; None means no expiry. ``force``
    ignores the ledger and therefore duplicates rows, unless ``truncate`` first clears the feeds' tables,
    quarantine and ledger entries. ``require_id`` treats a record without an id as invalid.

    A backlog is committed in batches of whole upload days, each capped at roughly ``commit_files`` files or
    ``commit_bytes`` bytes. This keeps file lists small enough to broadcast, and an interruption loses
    only the current batch. A forced or truncating load also reads in batches, but commits once.
    """

    feeds: tuple[Feed, ...] = FEEDS
    on_error: str = "ABORT_STATEMENT"
    resent: ResendPolicy = ResendPolicy.SKIP_UNCHANGED
    memory_days: int | None = LEDGER_RETENTION_DAYS
    force: bool = False
    truncate: bool = False
    require_id: bool = False
    commit_files: int = 100_000
    commit_bytes: int = 2**39
    csv: CsvFormat = FEED_FORMAT

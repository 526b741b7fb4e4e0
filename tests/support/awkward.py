"""A small synthetic dataset dominated by edge cases and deliberately malformed values."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from rollcall.plans.program import CODE_LISTS
from rollcall.sources.schemas import (
    CLAIMS,
    ENROLLMENT,
    FACILITIES,
    FEEDS,
    INSPECTIONS,
    OPERATORS,
    Feed,
)
from tests.support.tables import FIRST_UPLOAD, write_tables

_OPERATOR_IDS = [f"OP{number}" for number in range(16)] + ["", " OP1", "öp", "😀"]
_FACILITY_IDS = [f"F{number}" for number in range(24)] + ["", "f1", "F1 "]

_EDGE_CASE_NUMBERS = [
    None,
    "",
    " 12 ",
    "12.5",
    "-12.5",
    "+7",
    "1e1",
    "2.5E-1",
    ".5",
    "5.",
    "0",
    "-3",
    "\t4",
    "4\n",
    "١٢",
]
_EDGE_CASE_NUMBERS += ["1 2", "NaN", "0x10", "1d", "2147483647", "2147483647.5", "1_0"]
_EDGE_CASE_AMOUNTS = [
    *_EDGE_CASE_NUMBERS,
    "$1,234.505",
    "-700.005",
    "(90.00)",
    "$",
    "1,2,3",
    " $ 5 ",
    "9999999999.995",
]
_EDGE_CASE_MONTHS = [
    None,
    "",
    "2025-13",
    "2025-7",
    "2025/07",
    " 2025-07",
    "2025-07\n",
    "0000-01",
    "0001-01",
    "9999-12",
]
_MONTHS = [f"2025-{month:02d}" for month in range(1, 13)] + ["2024-12", "2026-01"]
_EDGE_CASE_DATES = [
    None,
    "",
    "31/12/2025",
    "2025-02-29",
    "02/29/2024",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2025-1-5",
]
_EDGE_CASE_DATES += [" 2025/03/09 ", "2025-03-09T00:00", "soon"]
_TEXTS = [
    None,
    "",
    " ",
    " Little Oak ",
    "ÉCOLE d'été",
    'the "big" house',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "\tx",
]
_TEXTS += ["\uffff", "😀"]
_CITIES = [
    None,
    "",
    " ST.ORREL-ON-TARN ",
    "d'arvenne",
    "île  morvane",
    "a/b_c\td",
    "3rd (east)",
    "'tis",
]
_REGIONS = [
    None,
    "",
    "North",
    " north ",
    "NRTH",
    "sth",
    "South",
    "Sorth",
    "NÖRTH",
    "Far Away",
    "OLD",
]
_FINDINGS = [
    None,
    "Capacity exceeded",
    " CAPACITY EXCEEDED ",
    "Capacity exceeded\n",
    "Nothing to report",
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: list, edge_cases: list = (), edge_case_rate: float = 0.2):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else values
        )

    def time(self) -> datetime:
        # Timestamps repeat, and include quarter boundaries and a time in a daylight saving gap.
        edge_cases = [
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 10, 1),
            datetime(2025, 9, 30, 23, 59, 59, 999999),
        ]
        return self.pick(
            [datetime(2025, 1, 6, 1) + timedelta(days=45 * step) for step in range(9)],
            edge_cases,
        )

    def day_text(self) -> str | None:
        day = date(2025, 1, 1) + timedelta(days=self.random.randrange(365))
        return self.pick(
            [
                f"{day:{fmt}}"
                for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%Y/%m/%d", "%d-%m-%Y")
            ],
            _EDGE_CASE_DATES,
        )

    def value(self, column: str) -> str | None:
        randrange = self.random.randrange
        if column in CODE_LISTS:
            code = self.pick(CODE_LISTS[column][:1] + CODE_LISTS[column])
            return self.pick([code], [None, "", code.upper(), f" {code}", "Other"])
        if column.endswith("_month"):
            return self.pick(_MONTHS, _EDGE_CASE_MONTHS)
        if column.endswith(("_date", "_created")):
            return self.day_text()
        if column.endswith(("_count", "_children")):
            return self.pick([str(randrange(1, 40))], _EDGE_CASE_NUMBERS)
        choices = {
            "operator_id": (_OPERATOR_IDS + ["OP0"] * 9, [None, "OP999"]),
            "facility_id": (_FACILITY_IDS + ["F0"] * 14, [None, "F999"]),
            "claim_id": ([f"C{randrange(700)}"], ["C1", "", "c1"]),
            "licensed_capacity": (
                [str(randrange(10, 60))],
                [*_EDGE_CASE_NUMBERS, None, None, "0", "0"],
            ),
            "claim_amount": (
                [f"{randrange(100, 30000)}.{randrange(100):02d}"],
                _EDGE_CASE_AMOUNTS,
            ),
            "city": (_CITIES, []),
            "region": (_REGIONS, []),
            "finding_summary": (_FINDINGS, []),
            "contact_email": (
                [f"desk{randrange(25)}@care.example"],
                [None, " ", " DESK1@CARE.EXAMPLE"],
            ),
            "street_address": (
                [f"{randrange(12)} Elm Row"],
                [None, "", " 1 elm row", "1 Elm\nRow"],
            ),
            "postal_code": (["A1", "a1 ", "B2"], [None, ""]),
        }
        return self.pick(
            *choices.get(
                column,
                ([f"{column} {randrange(500)}"], _TEXTS[column.endswith("_id") :]),
            )
        )

    def row(self, feed: Feed, **overrides) -> dict:
        lineage = {
            "_loaded_at": self.time(),
            "_source_file": self.pick(["a.csv", "b.csv", "A.csv", ""]),
        }
        return (
            {column: self.value(column) for column in feed.columns}
            | lineage
            | overrides
        )

    def field(self, value: str | None, feed: Feed) -> str:
        if value is None:
            return self.pick(
                ["", "NULL", "null", "N/A", r"\N", '""', '"NULL"'], [" NULL", "Null"]
            )
        if not feed.multiline:
            value = value.replace("\n", " ")
        must_quote = any(character in value for character in ',"\r\n')
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or self.random.random() < 0.1
            else value
        )

    def content(self, feed: Feed, malformed_rate: float) -> str:
        names = list(feed.columns)
        header = self.pick(
            [names],
            [
                names[::-1],
                names[:-1],
                [*names, ' "x'],
                [f" {n.upper()}" for n in names],
                [],
            ],
        )
        lines = [",".join(header)]
        for _ in range(self.pick([40], [0, 1, 10])):
            fields = [self.field(self.value(column), feed) for column in feed.columns]
            if self.random.random() < 0.05:
                fields[0] = "NULL"
            lines.append(
                ",".join(
                    self.pick(
                        [fields],
                        [fields[:-1], [*fields, ""], fields[:1], [" "]],
                        malformed_rate,
                    )
                )
            )
            lines += self.pick([[]], [[""]], 0.05)
        line_ending = self.pick(["\n", "\r\n"])
        return line_ending.join(lines) + self.pick([line_ending], ["", line_ending * 2])

    def uploads(self) -> list[dict]:
        names = [
            "a.csv",
            "b.csv.gz",
            "A.csv",
            "../up [1]*.csv",
            "_hidden.csv",
            ".gz",
            "c.csv.bz2",
            "",
            "é" * 300,
        ]
        uploads = []
        for file_id in self.random.sample(range(-5, 200), 70):
            feed = self.pick([*FEEDS, CLAIMS, CLAIMS, CLAIMS])
            content = self.pick(
                [self.content(feed, self.pick([0, 0, 0, 0.1, 0.3, 1]))], [""], 0.05
            )
            file_name = self.pick(names)
            feed_name = self.pick([feed.name], ["payroll"], 0.04)
            upload = {"file_name": file_name, "feed": feed_name, "content": content}
            uploaded_at = FIRST_UPLOAD + timedelta(
                days=32 * self.random.randrange(7), microseconds=self.pick([0, 0, 1])
            )
            uploads.append(
                self.pick([upload], uploads[:4], 0.3)
                | {"file_id": file_id, "last_modified": uploaded_at}
            )
        return uploads

    def license_changes(self) -> list[dict]:
        edge_cases = [
            date(2024, 5, 1),
            date(2024, 12, 31),
            date(2025, 6, 2),
            date(2025, 6, 30),
            date(9999, 12, 31),
        ]
        changes = [
            {
                "change_id": change_id,
                "operator_id": self.value("operator_id") or "OP999",
                "effective_date": self.pick(
                    [date(2025, month, 1) for month in range(1, 13)], edge_cases, 0.3
                ),
                "licensed_capacity": self.pick([20, 30, 45], [None, 0, -5]),
                "license_status": self.value("license_status"),
                "received_at": self.time(),
            }
            for change_id in range(60)
        ]
        return changes + changes[::7]

    def facility_changes(self) -> list[dict]:
        changes = [
            self.row(
                FACILITIES,
                facility_id=self.pick(_FACILITY_IDS[:9], ["N1", "N2", "N3"], 0.4),
            )
            | {"change_id": change_id, "received_at": self.time()}
            for change_id in range(25)
        ]
        return changes + changes[::5]

    def event(self) -> dict:
        return {
            "ts": self.pick(
                [
                    datetime(2025, 3, 1)
                    + timedelta(hours=12 * self.random.randrange(24))
                ],
                [None],
            ),
            "event_type": self.pick(["load", "query"], [None, "Load", "idle"], 0.1),
            "value": self.pick(
                [self.random.randrange(9999) / 64],
                [None, float("nan"), float("inf"), -float("inf")],
            ),
        }


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables with skewed keys: one facility and one operator get about a third of the references."""
    generator = _RowGenerator(seed)
    no_claims_id = "F23"
    return write_tables(
        folder,
        raw_operators=[
            generator.row(OPERATORS, operator_id=operator_id)
            for operator_id in _OPERATOR_IDS
        ],
        raw_facilities=[
            generator.row(FACILITIES, facility_id=facility_id)
            for facility_id in _FACILITY_IDS
        ],
        raw_subsidy_claims=[
            row
            for _ in range(1500)
            if (row := generator.row(CLAIMS))["facility_id"] != no_claims_id
        ],
        raw_enrollment=[generator.row(ENROLLMENT) for _ in range(1500)] * 2,
        raw_inspections=[
            generator.row(INSPECTIONS, inspection_id=f"I{number}")
            for number in range(200)
        ],
        license_changes=generator.license_changes(),
        facility_changes=generator.facility_changes(),
        region_aliases=[
            {"spelling": spelling, "region": region}
            for spelling, region in {
                "NRTH": "NORTH",
                "STH": "SOUTH",
                "OLD": "NRTH",
            }.items()
        ],
        stage_files=generator.uploads(),
        events=[generator.event() for _ in range(200)],
    )

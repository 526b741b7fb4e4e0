"""CSV parsing tests. Synthetic records written by Python's csv module must round-trip unchanged."""

import csv
import io
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.sources.csv_format import (
    IS_RECORD,
    NULL_TOKENS,
    CsvFormat,
    split_file_contents,
    with_errors,
    with_fields,
)
from rollcall.sources.schemas import CLAIMS, FACILITIES, Feed
from rollcall.sources.stage import WHOLE_FILE_BYTES, Stage
from tests.support.compare import collect_row_counts
from tests.support.tables import make_arrow_table, claim_line, upload

_VALUES = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    ",",
    '",',
    "é😀",
    "back\\slash",
    "Null",
    *NULL_TOKENS,
]
_MULTILINE_VALUES = ["two\nlines", "cr\r\nlf", "\n", 'a"\n\n"b']


def _generate_csv(feed: Feed, seed: int) -> tuple[str, dict[int, list[str]]]:
    """Return random CSV text and each record's fields, keyed by starting line number."""
    rng = random.Random(seed)
    newline = rng.choice(["\n", "\r\n"])
    text, records = f'a "header{newline}', {}
    for _ in range(150):
        text += newline * (rng.random() < 0.1)
        fields = rng.choices(
            _VALUES + _MULTILINE_VALUES * feed.multiline,
            k=len(feed.columns) + rng.choice([0, 0, 1, -1]),
        )
        records[text.count("\n") + 1] = fields
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator=newline,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        text += buffer.getvalue()
    return text.removesuffix(newline * (seed % 2)), records


@pytest.mark.parametrize("feed", [CLAIMS, FACILITIES], ids=lambda feed: feed.name)
@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole", "by_line"]
)
def test_round_trip_of_fields_and_line_numbers(
    spark, tmp_path, monkeypatch, feed, whole_file_bytes
):
    monkeypatch.setattr("rollcall.sources.csv_format._LINES_PER_CHUNK", 4)
    monkeypatch.setattr("rollcall.sources.stage._MOST_TASK_BYTES", 2000)
    files = [_generate_csv(feed, seed) for seed in range(6)]
    uploads = [
        upload(file_id, "sites.csv" + ".gz" * (file_id > 3), feed=feed)
        | {"content": text}
        for file_id, (text, _) in enumerate(files)
    ]
    stage = Stage(spark, str(tmp_path), whole_file_bytes)
    stage.put(spark.createDataFrame(make_arrow_table("stage_files", uploads)))

    positions = {f"field_{position}": position for position in range(1, 11)}
    records_df = with_fields(
        with_errors(stage.select(stage.uploads()).lines().filter(IS_RECORD)), positions
    )
    expected = Counter(
        (
            file_id,
            line_number,
            len(fields),
            *(None if f in NULL_TOKENS else f for f in fields),
            *[None] * (10 - len(fields)),
        )
        for file_id, (_, fields_by_line) in enumerate(files)
        for line_number, fields in fields_by_line.items()
    )
    assert (
        collect_row_counts(
            records_df, "file_id", "line_number", "found_fields", *positions
        )
        == expected
    )


@pytest.mark.parametrize(
    ("multiline", "expected"),
    [(False, [(2, 'a,"b'), (3, "c"), (4, "d")]), (True, [(2, 'a,"b\nc\nd')])],
)
def test_unclosed_quote_preserves_all_text(spark, multiline, expected):
    file_df = spark.range(1).select(F.lit('header\na,"b\nc\nd\n').alias("content"))
    assert collect_row_counts(
        split_file_contents(file_df, multiline).filter(IS_RECORD)
    ) == Counter(expected)


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole", "by_line"]
)
def test_lines_after_stray_quote_are_rejected_in_bounded_chunks(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr("rollcall.sources.csv_format._LINES_PER_CHUNK", 2)
    open_quote_error = "a quote stays open for 3 lines"
    field_count_error = "1 fields instead of 8, at character 3"
    expected = [
        (2, 'F1,"two\nlines",,,,,,', None),
        (4, 'F2,"stray,,,,,,\na\n', open_quote_error),
        (7, "b\nc\nd", open_quote_error),
        (10, 'e"', field_count_error),
        (11, "F3,,,,,,,", None),
        (12, '"f\ng\nh', open_quote_error),
        (15, "ij", field_count_error),
    ]
    text = "".join(
        f"{record}\n" for _, record, _ in [(1, 'a "header', None), *expected]
    )
    stage = Stage(spark, str(tmp_path), whole_file_bytes)
    csv_format = CsvFormat(open_quote_lines=3)
    uploads = [upload(1, "sites.csv", feed=FACILITIES) | {"content": text}]
    stage.put(spark.createDataFrame(make_arrow_table("stage_files", uploads)))

    records_df = with_errors(
        stage.select(stage.uploads(), csv=csv_format).lines().filter(IS_RECORD),
        csv=csv_format,
    )
    assert collect_row_counts(
        records_df, "line_number", "record", "error_message"
    ) == Counter(expected)
    head_df = stage.first_lines(stage.uploads(), 3, FACILITIES, csv_format).filter(
        IS_RECORD
    )
    assert collect_row_counts(head_df, "line_number", "record") == Counter(
        record[:2] for record in expected[:3]
    )


def test_error_messages_identify_malformed_records(spark):
    expected = {
        "C1,F1,soon,many,,,": None,
        'C1,F1,2026-01,3,"1,200.00",2026-02-01,Approved': None,
        "C1,F1,2026-01,3,1,200.00,2026-02-01,Approved": "8 fields instead of 7, at character 36",
        claim_line("C1") + ",": "8 fields instead of 7, at character 44",
        " ": "1 fields instead of 7, at character 2",
        claim_line('"N/A"'): "the record has no id",
    }
    lines_df = spark.createDataFrame(pa.table({"record": list(expected)}))
    records_df = lines_df.selectExpr(
        "*", f"'{CLAIMS.name}' AS feed", "2 AS line_number"
    )
    assert (
        dict(
            with_errors(records_df, require_id=True)
            .select("record", "error_message")
            .collect()
        )
        == expected
    )

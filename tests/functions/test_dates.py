from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from rollcall.functions.dates import (
    DATE_FORMATS,
    as_date,
    as_date_key,
    date_form,
    month_start,
    month_index,
    month_label,
    month_to_key,
    quarter_label,
)


def _parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", parser("text")).collect())


def test_parses_every_leap_year_date_in_every_format(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(366)]
    patterns = dict(
        zip(DATE_FORMATS, ("%Y-%m-%d", "%m/%d/%Y", "%Y/%m/%d", "%d-%m-%Y"), strict=True)
    )
    expected = {
        f" {day:{pattern}}": (day, date_format)
        for day in days
        for date_format, pattern in patterns.items()
    }
    assert (
        _parse_texts(
            spark, lambda text: F.struct(as_date(text), date_form(text)), expected
        )
        == expected
    )


def test_invalid_dates_parse_to_null(spark):
    texts = [
        None,
        "",
        "31/12/2025",
        "2025-02-29",
        "2025-1-5",
        "0000-01-01",
        "2025-03-09T00:00",
        "2025-03-09\n",
    ]
    assert _parse_texts(spark, as_date, texts) == dict.fromkeys(texts)


def test_date_key_requires_strict_year_month_format(spark):
    invalid = [
        "",
        "2025-13",
        "2025-00",
        "2025-7",
        "2025/07",
        " 2025-07",
        "2025-07\n",
        "0000-01",
        "٢٠٢٥-07",
    ]
    expected = {"2025-07": 202507, "0001-01": 101, "9999-12": 999912} | dict.fromkeys(
        invalid
    )
    assert _parse_texts(spark, as_date_key, expected) == expected
    assert {text: month_to_key(text) for text in expected} == expected


def test_derives_calendar_attributes_from_date_key(spark):
    keys_df = spark.sql("VALUES (202512), (202601), (104) AS months(date_key)")
    december, january, year_one = keys_df.select(
        month_label(), quarter_label(), month_start(), month_index()
    ).collect()
    assert december[:3] == ("2025-12", "2025-Q4", date(2025, 12, 1))
    assert year_one[:3] == ("0001-04", "0001-Q2", date(1, 4, 1))
    assert january[3] - december[3] == 1

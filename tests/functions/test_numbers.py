import math
import random
import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.functions.numbers import as_amount, as_count, ratio, sum_prorated_sql

_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def _round_half_up(value: Fraction, decimals: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-decimals)


def _parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", parser("text")).collect())


@pytest.fixture(scope="module")
def scribbles() -> set[str]:
    """Generate random strings of digits and number formatting characters. About a third are valid numbers."""
    rng = random.Random(7)
    texts = {
        "".join(rng.choices("00123455699..-+e $,", k=rng.randrange(13)))
        for _ in range(6000)
    }
    return {text for text in texts if not re.search(r"e[-+$,]*[0-9$,]{4}", text)}


def test_as_count_matches_exact_arithmetic(spark, scribbles):
    def expected_count(text):
        count = (
            _round_half_up(Fraction(text), 0)
            if _NUMBER_PATTERN.fullmatch(text)
            else None
        )
        return count if count is not None and -(2**31) <= count < 2**31 else None

    assert _parse_texts(spark, as_count, scribbles) == {
        text: expected_count(text) for text in scribbles
    }


def test_as_amount_matches_exact_arithmetic(spark, scribbles):
    def expected_amount(text):
        cleaned = re.sub("[$,]", "", text)
        amount = (
            _round_half_up(Fraction(cleaned), 2)
            if _NUMBER_PATTERN.fullmatch(cleaned)
            else None
        )
        return amount if amount is not None and abs(amount) < 10**10 else None

    assert _parse_texts(spark, as_amount, scribbles) == {
        text: expected_amount(text) for text in scribbles
    }


def test_as_count_edge_cases(spark):
    expected = {
        None: None,
        "12.5": 13,
        "-12.5": -13,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "-2147483648": -2147483648,
        "0.4" + "9" * 60: 0,
        "0" * 60 + "7": 7,
        "1" + "0" * 60 + "e-59": 10,
        "1e-999999999": 0,
        "0e99999999999": 0,
        "1e99999999999": None,
        **dict.fromkeys(["4\n", "\t4", "١٢", "NaN", "Infinity", "1d", "0x10"]),
    }
    assert _parse_texts(spark, as_count, expected) == expected


def test_as_amount_edge_cases(spark):
    expected = {
        "$18,900.005": Decimal("18900.01"),
        "-700.005": Decimal("-700.01"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "(90.00)": None,
        "$": None,
    }
    assert _parse_texts(spark, as_amount, expected) == expected


def test_ratio_rounds_half_away_from_zero_and_handles_zero_denominator(spark):
    df = spark.sql(
        "VALUES (1, 8), (-1, 8), (201, 200), (5, 0), (5, NULL) AS pairs(a, b)"
    )
    actual = [row[0] for row in df.select(ratio("a", "b")).collect()]
    assert actual == [Decimal("0.13"), Decimal("-0.13"), Decimal("1.01"), None, None]


def test_prorated_totals_are_rounded_once_from_exact_sum(spark):
    rng = random.Random(3)
    rows = [
        (
            group,
            Decimal(rng.randrange(-(10**5), 10**9)).scaleb(-2),
            rng.randrange(1, 9),
            rng.choice([3, 6, 12, -4]),
        )
        for group in range(500)
        for _ in range(3)
    ]
    exact_sums = defaultdict(Fraction)
    for group, amount, numerator, denominator in rows:
        exact_sums[group] += Fraction(amount) * numerator / denominator

    df = spark.createDataFrame(
        rows, "id int, amount decimal(22,2), part bigint, whole bigint"
    )
    totals_df = df.groupBy("id").agg(
        F.expr(sum_prorated_sql("amount", "part", "whole"))
    )
    assert dict(totals_df.collect()) == {
        group: float(_round_half_up(total, 2)) for group, total in exact_sums.items()
    }

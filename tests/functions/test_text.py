import pytest
from pyspark.sql import functions as F

from rollcall.functions.text import normalized, title_case


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" UPPER  dunmarrow ", "Upper  Dunmarrow"),
        ("ST.ORREL-ON-TARN", "St.Orrel-On-Tarn"),
        ("D'ARVENNE", "D'arvenne"),
        ("île MORVANE (east)", "Île Morvane (East)"),
        ("3RD\tline", "3rd\tLine"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case_capitalizes_after_whitespace_or_punctuation(spark, text, expected):
    df = spark.range(1).select(F.lit(text).cast("string").alias("city"))
    assert df.select(title_case("city")).first()[0] == expected


def test_normalized_trims_only_leading_and_trailing_spaces(spark):
    df = spark.range(1).select(F.lit(" \tfar  nörth ").alias("region"))
    assert df.select(normalized("region")).first()[0] == "\tFAR  NÖRTH"

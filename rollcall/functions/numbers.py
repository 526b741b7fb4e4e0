"""Parsing of counts and monetary amounts, and division that is accurate to the cent.

Parsers take a column name and never raise: unparseable values become null. All rounding is
half away from zero and done on decimals, so results do not depend on partitioning. Nearly all values
are short, plain numbers, which take a fast path that avoids the regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_PATTERN = r"^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def is_numeric(column: str) -> Column:
    """Check whether the trimmed string is ASCII digits with an optional sign, decimal point and exponent."""
    return F.expr(f"{column} RLIKE r'{_NUMERIC_PATTERN}'")


def _parse_decimal_sql(expr: str, decimal_type: str) -> str:
    # Check the magnitude as a double first: casting 1e-999999999 to decimal hangs.
    return f"""
        CASE WHEN {expr} RLIKE r'{_NUMERIC_PATTERN}' THEN
            CASE WHEN abs(double({expr})) < 1e-3 THEN CAST(0 AS {decimal_type})
                 WHEN abs(double({expr})) < 1e11 THEN try_cast({expr} AS {decimal_type}) END
        END"""


def _trim_digits_sql(column: str) -> str:
    return f"trim(BOTH '0123456789' FROM {column})"


def as_count(column: str) -> Column:
    """Parse a count, rounded to an integer ('12.5' becomes 13). Returns null on int overflow."""
    return F.expr(f"""
        CASE WHEN octet_length({column}) BETWEEN 1 AND 9 AND {_trim_digits_sql(column)} = '' THEN int({column})
             ELSE try_cast({_parse_decimal_sql(column, "decimal(10,0)")} AS int) END""")


def as_amount(column: str, decimals: int = 2) -> Column:
    """Parse an amount, ignoring '$' and ',', rounded to ``decimals`` places. Null beyond ten integer digits."""
    cleaned = f"replace(replace({column}, '$'), ',')"
    decimal_type = f"decimal({10 + decimals},{decimals})"
    return F.expr(f"""
        CASE WHEN octet_length({column}) BETWEEN 2 AND 10 AND {_trim_digits_sql(column)} IN ('', '.')
             THEN CAST({column} AS {decimal_type})
             ELSE {_parse_decimal_sql(cleaned, decimal_type)} END""")


def sum_money(column: str) -> Column:
    """Sum a column as decimal(22,2), so the type stays the same across repeated aggregations."""
    return F.expr(f"CAST(sum({column}) AS decimal(22,2))")


def ratio_sql(
    numerator: str, denominator: str, decimal_type: str = "decimal(22,2)"
) -> str:
    """Return ``ratio`` as a SQL string, for use in view definitions."""
    quotient = f"try_divide(CAST({numerator} AS decimal(22,2)), CAST({denominator} AS decimal(19,0)))"
    return f"CAST({quotient} AS {decimal_type})"


def ratio(
    numerator: str, denominator: str, decimal_type: str = "decimal(22,2)"
) -> Column:
    """Divide two SQL expressions and round to ``decimal_type``. Returns null for a zero or null denominator."""
    return F.expr(ratio_sql(numerator, denominator, decimal_type))


def sum_prorated_sql(amount: str, numerator: str, denominator: str) -> str:
    """Return SQL for the sum of amount * numerator / denominator, rounded to cents once, as a double.

    Rows with a null or zero ``denominator`` are ignored. Spark keeps only six decimal places when dividing
    a product this wide, so the integer quotient and the remainder are handled separately. Rounding to twelve
    places first lets repeating fractions, such as thirds and sixths, sum to an exact half cent.
    """
    product = f"({amount} * {numerator})"
    divisor = f"CAST(nullif({denominator}, 0) AS decimal(19,0))"
    prorated = f"CAST({product} DIV {divisor} + ({product} % {divisor}) / {divisor} AS decimal(36,16))"
    return f"double(round(round(sum({prorated}), 12), 2))"

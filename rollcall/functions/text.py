"""String normalization for names and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the position after ASCII whitespace or punctuation, except the apostrophe (\x27).
_WORD_START = r"(?<=[\s\p{Punct}&&[^\x27]])"


def normalized(column: str) -> Column:
    """Trim and uppercase a string so that spellings can be compared."""
    return F.expr(f"upper(trim({column}))")


def title_case(column: str) -> Column:
    """Trim a string and capitalize each word.

    Unlike ``initcap``, this also treats punctuation as a word boundary, so 'ST.ORREL-ON-TARN' becomes
    'St.Orrel-On-Tarn'. Apostrophes are not word boundaries.
    """
    words = f"split(lower(trim({column})), r'{_WORD_START}')"
    capitalized = f"array_join(transform({words}, word -> upper(left(word, 1)) || substr(word, 2)), '')"
    return F.expr(
        f"if({column} RLIKE '[^A-Za-z ]', {capitalized}, initcap(trim({column})))"
    )


def sql_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

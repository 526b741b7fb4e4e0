"""Column expressions over whole texts, using only Spark built-in functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def without(text: Column, chars: str) -> Column:
    """Remove ``chars`` from the text. One ``replace`` per character works on bytes and is faster than a regex."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), chars, text)


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def array_sum(numbers: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an array.

    Appending to an array copies it, so the sums are computed over blocks of about sqrt(n) elements.
    """

    def cumsum_by_blocks(values: Column, block_size: Column) -> Column:
        def prefix_sum_at(index: Column, block_sums: Column) -> Column:
            block_index = F.floor(index / block_size).cast("int")
            block_prefix = F.slice(
                values, block_index * block_size + 1, index % block_size + 1
            )
            return array_sum(F.slice(block_sums, 1, block_index)) + array_sum(
                block_prefix
            )

        starts = F.sequence(F.lit(0), F.size(values), block_size)
        block_sums = F.transform(
            starts, lambda start: array_sum(F.slice(values, start + 1, block_size))
        )
        return let(
            block_sums,
            lambda sums: F.transform(
                values, lambda _, index: prefix_sum_at(index, sums)
            ),
        )

    return let(
        numbers,
        lambda values: cumsum_by_blocks(values, F.sqrt(F.size(values)).cast("int") + 1),
    )

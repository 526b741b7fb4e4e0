"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *"row document text_hash node rank name value count words lines ids runs digest grade length judged".split(),
    *"kept spans score features component_id position a.b".split(),
)


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (*row, "en", "web")[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row, strict=True)) for row in full_rows], DOCUMENTS
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    )


def words(count: int, seed: int) -> list[str]:
    """Generate random pronounceable words, varied enough that 5-grams do not repeat by chance."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprstv" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and long texts, a duplicate row and a duplicate ID."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\x0b\x0c\r"),
        (first_id + 3, make_text(30_000, first_id)),
        (first_id + 4, make_text(40, first_id + 4), None, None),
        *[(first_id + 5, make_text(40, first_id + 5))] * 2,
        (first_id + 6, make_text(40, first_id + 6)),
        (first_id + 6, make_text(40, first_id + 7)),
        (first_id + 7, "😀 naïve café 漢字 \x00 " * 3),
        (None, make_text(40, first_id + 8)),
        (None, None, None, None),
    ]


def query_duckdb(query: str, docs_table: pa.Table) -> Counter:
    with duckdb.connect() as connection:
        return Counter(
            connection.register("documents", docs_table).sql(query).fetchall()
        )

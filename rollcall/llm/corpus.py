"""Helpers for reading a corpus, building document keys and joining results back to the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "text_hash")

_SAMPLE_MARGIN = 1.25
_SAMPLE_BUCKETS = 2**40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: doc_id, quality and toxic. Each label is 0, 1 or null."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. The hash only distinguishes texts that share an id."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def earliest(*sort_cols: Column, then: Sequence[str] = ()) -> Column:
    """Aggregate to the key of the first row, ordered by ``sort_cols``, document key (null ids last) and ``then``."""
    return F.min(
        F.struct(
            *sort_cols, F.isnull("doc_id").alias("unnumbered"), *DOCUMENT_KEY, *then
        )
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``findings``, which must have at most one row per document key.

    The columns of ``docs`` are nested in a ``row`` struct to avoid name collisions, and the findings columns are null
    for unmatched documents. A shuffle hash join avoids sorting the texts.
    """
    keyed_docs = docs.select(
        F.struct(*document_key()).alias("document"), F.struct("*").alias("row")
    )
    keyed_findings = findings.withColumn("document", F.struct(*DOCUMENT_KEY)).drop(
        *DOCUMENT_KEY
    )
    return keyed_docs.join(keyed_findings.hint("shuffle_hash"), "document", "left")


def with_result_columns(
    docs: DataFrame, findings: DataFrame, **results: Column
) -> DataFrame:
    """Add or replace columns of ``docs`` with ``results``, evaluated against the output of ``join_findings``."""
    result_cols = {name: result.alias(name) for name, result in results.items()}
    doc_cols = [
        result_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in docs.columns
    ]
    return join_findings(docs, findings).select(*doc_cols, *result_cols.values())


def is_first_occurrence() -> Column:
    """Flag exactly one row per distinct id and text in the output of ``join_findings``."""
    return F.row_number().over(Window.partitionBy("document").orderBy("document")) == 1


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Return a deterministic training sample of at most ``max_rows`` rows, selected by hashing ``hash_cols``.

    Rows are filtered before the shuffle, so no task receives many more than ``max_rows``.
    """
    bucket = F.pmod(F.xxhash64(*hash_cols), F.lit(_SAMPLE_BUCKETS))
    fraction = _SAMPLE_MARGIN * max_rows / max(df.count(), 1)
    return (
        df.filter(bucket < fraction * _SAMPLE_BUCKETS)
        .orderBy(bucket, *hash_cols)
        .limit(max_rows)
    )


def sample_graded_texts(docs: DataFrame, grades: DataFrame, max_docs: int) -> DataFrame:
    """Sample the ``text`` and ``grade`` of at most ``max_docs`` documents, given rows of doc_id and grade.

    Rows with a null id or grade are skipped. Each id appears once, with its lowest grade and its lexicographically
    first text. The sample is bounded and broadcast, so the corpus is scanned but not shuffled.
    """
    labels = (
        grades.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    graded = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(labels, max_docs, "doc_id")), "doc_id"
    )
    return graded.groupBy("doc_id", "grade").agg(F.min(text_or_empty()).alias("text"))

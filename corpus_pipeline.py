"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage reads the previous stage's output and is materialized before the next one starts. All but the last
preserve the ``documents`` schema, including any extra columns. Nulls, duplicate rows and empty tables are handled
as documented in ``rollcall.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.codec import tokenizer_path
from rollcall.llm.corpus import read_documents
from rollcall.llm.line_dedup import drop_repeated_lines
from rollcall.llm.near_dedup import drop_near_duplicates
from rollcall.llm.packing import pack_documents
from rollcall.llm.quality_rules import drop_low_quality
from rollcall.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from rollcall.llm.secret_scan import (
    generate_training_tokens,
    redact_secrets,
    train_randomness_model,
)
from rollcall.storage.scratch import materialize


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each repeated run of lines, and drop documents left with no words."""
    return _recompute_n_chars(drop_repeated_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a mask. No documents are dropped."""
    return _recompute_n_chars(
        redact_secrets(docs, train_randomness_model(generate_training_tokens(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

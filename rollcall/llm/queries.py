"""Queries that run each operator with production settings on the ``documents`` table in a directory.

Each query returns a report with one row per document or chunk, with long outputs replaced by their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import pii, secret_scan
from rollcall.llm.bpe import encode_documents
from rollcall.llm.codec import tokenizer_path
from rollcall.llm.corpus import read_documents, read_labels
from rollcall.llm.exact_dedup import mark_exact_duplicates, normalised_text
from rollcall.llm.line_dedup import remove_repeated_lines
from rollcall.llm.near_dedup import mark_near_duplicates
from rollcall.llm.packing import pack_documents
from rollcall.llm.quality_classifier import grade_quality, train_quality_model
from rollcall.llm.quality_rules import COUNT_COLUMNS, evaluate_quality
from rollcall.llm.spans import listed
from rollcall.llm.toxicity import learn_lexicon, score_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

JUNK, READABLE, READABLE_AND_CIVIL = 0, 1, 2
TOXICITY_THRESHOLD = 0.3


def _span_report(
    docs: DataFrame, spans_col: str, base_kinds: tuple[str, ...]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans_col, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_digest = F.sha2(
        listed(F.filter(spans_col, lambda span: span["base"])), 256
    ).alias("base_sha256")
    return docs.select(
        "doc_id",
        *map(count_spans, base_kinds),
        base_digest,
        listed(F.col(spans_col)).alias("spans"),
    )


def _is_held_out() -> Column:
    """Flag the 25% holdout split, whose labels are never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus, and report the ids of their source documents."""
    deduplicated = remove_repeated_lines(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    source_ids = F.sort_array(F.array_distinct("removed_runs.source_id")).alias(
        "source_ids"
    )
    n_runs = F.size("removed_runs").cast("bigint").alias("n_removed_runs")
    return deduplicated.select("doc_id", "text", "n_removed_lines", n_runs, source_ids)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes the base rules and its language and source's IQR fences."""
    results = evaluate_quality(read_documents(spark, sf_dir))
    return results.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's expected grade and its probability of being readable, which determines ``kept``.

    Training grades are derived from the quality and toxicity labels: junk, readable but toxic, or readable and civil.
    """
    docs = read_documents(spark, sf_dir)
    readable_grade = F.when(F.col("toxic") == 1, READABLE).otherwise(READABLE_AND_CIVIL)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, readable_grade
    )
    model = train_quality_model(
        docs,
        read_labels(spark, sf_dir).filter(~_is_held_out()).withColumn("grade", grade),
    )
    graded = grade_quality(docs, model, min_grade=READABLE)
    return graded.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return encode_documents(
        read_documents(spark, sf_dir), tokenizer_file, decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the base kinds."""
    return _span_report(
        pii.find_personal_data(read_documents(spark, sf_dir)),
        "personal_spans",
        pii.BASE_KINDS,
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    docs = read_documents(spark, sf_dir).select(
        "doc_id", "text", F.sha2(normalised_text(), 256).alias("text_sha256")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's connected component at an 85% Jaccard similarity threshold on five-word shingles."""
    marked = mark_near_duplicates(read_documents(spark, sf_dir), percent=85)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learnt from the training split."""
    docs = read_documents(spark, sf_dir)
    scored = score_toxicity(
        docs, learn_lexicon(docs, read_labels(spark, sf_dir).filter(~_is_held_out()))
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the base kinds."""
    docs = read_documents(spark, sf_dir)
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_tokens(docs)
    )
    return _span_report(
        secret_scan.find_secrets(docs, model), "secret_spans", secret_scan.BASE_KINDS
    )


def packing_layout(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed 1,024-token training sequences."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_documents(spark, sf_dir), tokenizer_file, END_OF_DOCUMENT, with_ids=False
    )

"""Quality rules with adaptive thresholds per language and source, using only DataFrame operations.

Signals are computed once per document and aggregated into KLL quantile sketches per language and source, which can
be stored and merged across batches. Each sketch's quartiles define interquartile range (IQR) fences, and documents
outside their group's fences are rejected. This drops outliers, not a fixed fraction, so clean sources lose no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import DOCUMENT_KEY, document_key, text_or_empty
from rollcall.llm.expressions import (
    WHITESPACE,
    WORD_PATTERN,
    array_sum,
    let,
    without,
    extract_words,
)
from rollcall.operators.joins import lookup_join
from rollcall.storage.scratch import materialize

GROUP = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SKETCH_SIZE = 2048


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as a SQL expression for a ratio of counts.

    ``least_spread`` is a lower bound on the IQR, needed for signals that are zero in most documents.
    Only high values count as outliers unless ``two_sided`` is set.
    """

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.25, two_sided=True),
    Signal("symbol_rate", "try_divide(n_symbols, n_words)", 0.02),
    Signal("capital_share", "try_divide(n_capitals, word_chars)", 0.04),
    Signal("dup_line_share", "try_divide(n_dup_lines, n_lines)", 0.1),
)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be in ascending order."""
    return array_sum(
        F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words in duplicate windows, found by sorting. Most texts have no duplicates and skip the sort."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    entries = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    n_covered = let(
        let(F.sort_array(entries), find_duplicate_starts), _count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    windows = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + i] for i in range(WINDOW_WORDS))
        ),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(windows, _count_words_in_repeated_windows)
    ).otherwise(0)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return the key, group, ``COUNT_COLUMNS``, ``SIGNALS`` and ``base_failed`` for each row of ``docs``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts the words in
    five-word windows that occur more than once. Regardless of group, a text fails the base rules if it has fewer
    than ten words or more than 20% of them are in such windows. Signals are null for texts with no words.
    """
    text = F.col("text")
    parsed = docs.select(
        *document_key(), *GROUP, text_or_empty().alias("text")
    ).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(without(text, WHITESPACE)),
        "n_symbols": F.octet_length(text) - F.octet_length(without(text, SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    counts = parsed.select(
        *DOCUMENT_KEY,
        *GROUP,
        *(n.cast("bigint").alias(name) for name, n in count_exprs.items()),
    )
    return counts.selectExpr(
        *DOCUMENT_KEY,
        *GROUP,
        *COUNT_COLUMNS,
        *(f"round({signal.ratio}, 3) AS {signal.name}" for signal in SIGNALS),
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
    )


def _sketch_columns() -> list[str]:
    return ["n_words", *(signal.name for signal in SIGNALS)]


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build KLL sketches of each signal and ``n_words`` per language and source, from texts passing the base rules."""
    sketches = (
        F.kll_sketch_agg_double(F.col(name).cast("double"), _SKETCH_SIZE).alias(name)
        for name in _sketch_columns()
    )
    return (
        metrics.filter("NOT base_failed")
        .groupBy(*GROUP)
        .agg(F.count("*").alias("documents"), *sketches)
    )


def merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge sketches grouped by ``group_cols``, e.g. across batches or across the sources of a language."""
    merged = (
        F.kll_merge_agg_double(name, _SKETCH_SIZE).alias(name)
        for name in _sketch_columns()
    )
    return sketches.groupBy(*group_cols).agg(
        F.sum("documents").alias("documents"), *merged
    )


def _group_quartiles(
    sketches: DataFrame, group_cols: tuple[str, ...], min_documents: int, alias: str
) -> DataFrame:
    """Return the quartiles of all signals as one struct column, for each group with at least ``min_documents``."""
    ranks = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    quartiles = (
        F.kll_sketch_get_quantile_double(column, ranks).alias(column)
        for column in _sketch_columns()
    )
    eligible_groups = merge_sketches(sketches, *group_cols).filter(
        F.col("documents") >= min_documents
    )
    return materialize(
        eligible_groups.select(*group_cols, F.struct(*quartiles).alias(alias))
    )


def _is_outlier(signal: Signal, iqr_factor: float) -> Column:
    """Check a signal against its IQR fences, widened for texts below the group's median length, which are noisier."""
    value = F.col(signal.name)
    quartiles = F.col("norm")[signal.name]
    noise_scale = F.sqrt(
        F.greatest(F.try_divide(F.col("norm.n_words")[1], "n_words"), F.lit(1.0))
    )
    margin = iqr_factor * F.greatest(
        noise_scale * (quartiles[2] - quartiles[0]), F.lit(signal.least_spread)
    )
    return (value > quartiles[2] + margin) | (
        F.lit(signal.two_sided) & (value < quartiles[0] - margin)
    )


def evaluate_quality(
    docs: DataFrame,
    iqr_factor: float = 4.0,
    min_documents: int = 30,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return the output of ``compute_quality_metrics`` with ``outliers`` (the outlying signals' names) and ``kept``.

    Fences are ``iqr_factor`` IQRs beyond the quartiles of the document's language and source. A source with fewer
    than ``min_documents`` falls back to its language, and a language with fewer falls back to the whole corpus,
    regardless of its size. Pass ``earlier_sketches``, from ``sketch_signals``, to include previous batches.

    A null language or source forms its own group. Null and empty texts fail the base rules. Duplicate rows are each
    counted and get the same result. Quartiles are exact up to 2,048 documents, with about 0.1% rank error beyond that.
    """
    metrics = materialize(compute_quality_metrics(docs))
    sketches = materialize(sketch_signals(metrics))
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    source_quartiles = _group_quartiles(sketches, GROUP, min_documents, "source_norm")
    language_quartiles = _group_quartiles(
        sketches, ("lang",), min_documents, "language_norm"
    )
    corpus_quartiles = _group_quartiles(sketches, (), 1, "corpus_norm")
    joined = lookup_join(metrics, source_quartiles, GROUP, "left", null_safe=True)
    joined = lookup_join(
        joined, language_quartiles, "lang", "left", null_safe=True, skew_from=metrics
    )
    outliers = F.array_compact(
        F.array(
            *(
                F.when(_is_outlier(signal, iqr_factor), signal.name)
                for signal in SIGNALS
            )
        )
    )
    return (
        joined.withColumn(
            "norm",
            F.coalesce("source_norm", "language_norm", corpus_quartiles.scalar()),
        )
        .select(*metrics.columns, outliers.alias("outliers"))
        .withColumn("kept", F.expr("NOT base_failed AND size(outliers) = 0"))
    )


def drop_low_quality(
    docs: DataFrame, iqr_factor: float = 4.0, min_documents: int = 30
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    rejected = evaluate_quality(docs, iqr_factor, min_documents).filter("NOT kept")
    rejected_keys = rejected.select(
        F.struct(*DOCUMENT_KEY, *GROUP).alias("judged")
    ).distinct()
    keyed_docs = docs.select(
        F.struct(*document_key(), *GROUP).alias("judged"), F.struct("*").alias("row")
    )
    return keyed_docs.join(
        rejected_keys.hint("shuffle_hash"), "judged", "left_anti"
    ).select("row.*")

"""Find and remove repeated runs of lines with a suffix array over line ids, using only DataFrame operations.

1. Assign an integer id to every line that occurs more than once. A unique line cannot be part of a repeat, so it
   ends a *stretch* of consecutive repeated lines, as does the end of a document. Identical stretches are exact
   duplicates, so only the first occurrence is processed further. Suffixes extend to the end of their stretch.
2. Sort the suffixes by prefix doubling (Manber and Myers, 1993): pass k ranks their first 2^k lines using two ranks
   from the previous pass. A stretch is excluded from later passes once its suffixes have no ties left to break.
3. Suffixes that share their first n lines form a longest common prefix (LCP) interval of depth n in the suffix
   array. For each suffix, find the deepest interval in which it is not the earliest. That depth is the length of the
   longest previously seen run starting there, and the earliest member is the run's first occurrence.

Intervals are only aggregated and joined back with hot keys salted, so a line may occur in any fraction of the
documents without causing skew. The number of passes is logarithmic in the length of the longest repeated run.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    DOCUMENT_KEY,
    with_result_columns,
    join_findings,
    document_key,
    earliest,
    text_or_empty,
)
from rollcall.llm.expressions import WORD_PATTERN, array_sum, let
from rollcall.llm.naming import with_ordered_ids
from rollcall.operators.joins import lookup_join
from rollcall.session import get_shuffle_partitions
from rollcall.storage.scratch import (
    materialize,
    materialize_compactly,
    materialize_result,
)

# Number of bits of the LCP depth resolved by each descent step.
_DIGITS_PER_STEP = 3
_SALTS_PER_TASK = 2
_SUFFIX_COLUMNS = ("stretch", "position", "lines_left")

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
# Shorter runs with no letters or digits are treated as formatting, such as a blank line or a closing brace.
_LAYOUT_CHARS = 50


def _stretch_window() -> Window:
    return Window.partitionBy("stretch").orderBy("position")


def _is_deletable(chars: Column, has_text: Column, min_chars: int) -> Column:
    """Check whether a run may be deleted. The check is monotonic: if a stretch fails, so does every run within it."""
    return (has_text | (chars >= _LAYOUT_CHARS)) & (chars >= min_chars)


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Return lines that occur more than once, each with a ``line_id``. Lines are compared by 128 bits of SHA-256."""
    lines = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY,
        F.posexplode(F.split(text_or_empty(), "\n")).alias("line_number", "line"),
    )
    digest = F.unhex(F.substring(F.sha2("line", 256), 1, 32)).alias("digest")
    chars = F.length("line").alias("chars")
    has_text = F.col("line").rlike(_LETTER_OR_DIGIT).alias("has_text")
    digests = materialize(
        lines.select(*DOCUMENT_KEY, "line_number", chars, has_text, digest)
    )
    repeated = digests.groupBy("digest").count().filter("count > 1").drop("count")
    line_ids = repeated.sortWithinPartitions("digest").withColumn(
        "line_id", F.monotonically_increasing_id()
    )
    return lookup_join(digests, line_ids, "digest")


def line_stretches(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Return one row per stretch that meets ``min_lines`` and ``min_chars`` and is not just formatting.

    Each row has the document key, the stretch's ``first_line``, and the per-line arrays ``line_ids``, ``chars`` and
    ``has_text`` (whether the line contains a letter or digit).
    """
    lines = F.col("lines")

    def follows_gap(index: Column) -> Column:
        return ~F.get(lines, index - 1)["line_number"].eqNullSafe(
            lines[index]["line_number"] - 1
        )

    def split_at(starts: Column) -> Column:
        ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(lines))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    sorted_lines = F.sort_array(
        F.collect_set(F.struct("line_number", "line_id", "chars", "has_text"))
    ).alias("lines")
    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), follows_gap)
    line_columns = (
        "run.line_id AS line_ids",
        "run.chars AS chars",
        "run.has_text AS has_text",
    )
    deletable = _is_deletable(
        array_sum(F.col("chars")), F.array_contains("has_text", True), min_chars
    )
    return (
        _repeated_lines(docs)
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_lines)
        .select(*DOCUMENT_KEY, F.explode(let(starts, split_at)).alias("run"))
        .selectExpr(*DOCUMENT_KEY, "run[0].line_number AS first_line", *line_columns)
        .filter((F.size("chars") >= min_lines) & deletable)
    )


def deduplicate_stretches(stretches: DataFrame) -> DataFrame:
    """Return each distinct stretch with the location of its ``first`` occurrence."""
    return stretches.groupBy("line_ids", "chars", "has_text").agg(
        earliest(then=["first_line"]).alias("first")
    )


def _with_next_rank(suffixes: DataFrame, width: int) -> DataFrame:
    return suffixes.withColumn(
        "next_rank", F.lead("rank", width, -1).over(_stretch_window())
    )


def _double_prefix_ranks(suffixes: DataFrame, width: int) -> DataFrame:
    """Combine the ranks of each suffix's first and next ``width`` lines into the rank of the doubled prefix.

    Suffixes are salted by the ``lane`` column. Each rank pair is sorted once per salt it occurs with, then joined back.
    """
    rank_cols = ["rank", "next_rank"]
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(suffixes.sparkSession)
    salted = suffixes.select(*_SUFFIX_COLUMNS, *rank_cols).withColumn(
        "lane", F.pmod(F.xxhash64("position"), F.lit(num_salts))
    )
    pair_ranks = with_ordered_ids(
        salted.groupBy(*rank_cols, "lane").count(), rank_cols, "place"
    ).select(
        *rank_cols,
        "lane",
        F.min("place").over(Window.partitionBy(*rank_cols)).alias("new_rank"),
        (F.sum("count").over(Window.partitionBy(*rank_cols)) > 1).alias("tied"),
    )
    ranked = salted.join(pair_ranks, [*rank_cols, "lane"]).selectExpr(
        *_SUFFIX_COLUMNS, "new_rank AS rank", "tied"
    )
    has_ties = F.bool_or(F.col("tied") & (F.col("lines_left") > 2 * width)).over(
        Window.partitionBy("stretch")
    )
    return _with_next_rank(ranked, 2 * width).withColumn("goes_on", has_ties)


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array stored as one DataFrame of ranks per prefix-doubling pass.

    ``levels[k]`` holds the ``rank`` of each suffix's first 2^k lines, which identifies its LCP interval at that depth,
    and whether it is ``tied`` with another suffix. Suffixes are keyed by ``position``, which increases in corpus
    order and is consecutive within a ``stretch``. The first level also holds each line's location in its document.
    """

    levels: list[DataFrame]

    @classmethod
    def of(cls, stretches: DataFrame) -> "SuffixArray":
        """Build a suffix array from the materialized output of ``deduplicate_stretches``."""
        explode_lines = (
            "posexplode(arrays_zip(line_ids, chars, has_text)) AS (at, line)"
        )
        lines = (
            stretches.repartitionByRange("first")
            .sortWithinPartitions("first")
            .selectExpr("first.*", "size(chars) AS n_lines", explode_lines)
            .withColumn("position", F.monotonically_increasing_id())
            .selectExpr(
                *DOCUMENT_KEY,
                "first_line + at AS line_number",
                "line.chars",
                "line.has_text",
                "position - at AS stretch",
                "position",
                "n_lines - at AS lines_left",
                "line.line_ids AS rank",
                "true AS tied",
                "n_lines > 1 AS goes_on",
            )
        )
        levels = [materialize_compactly(_with_next_rank(lines, 1), like=stretches)]
        while not (unsorted := levels[-1].filter("goes_on")).isEmpty():
            levels.append(
                materialize_compactly(
                    _double_prefix_ranks(unsorted, 2 ** (len(levels) - 1)),
                    like=unsorted,
                )
            )
        return cls(levels)

    def in_order(self) -> DataFrame:
        """Return the positions of all suffixes, sorted lexicographically by their line ids."""
        ranked = (
            level.select("position", F.lit(k).alias("level"), "rank")
            for k, level in enumerate(self.levels)
        )
        ranks = F.sort_array(F.collect_list(F.struct("level", "rank"))).alias("ranks")
        return (
            reduce(DataFrame.union, ranked)
            .groupBy("position")
            .agg(ranks)
            .orderBy("ranks")
            .select("position")
        )


def _leading_block_ranks(level: DataFrame, width: int) -> DataFrame:
    """Return the ranks of each tied suffix's leading full blocks of ``width`` lines, up to the per-step limit."""
    block_ranks = [
        F.lead("rank", block * width).over(_stretch_window())
        for block in range(2**_DIGITS_PER_STEP - 1)
    ]
    blocks = level.filter(F.col("lines_left") >= width).withColumn(
        "ahead", F.array_compact(F.array(*block_ranks))
    )
    return blocks.filter("tied").select("stretch", "position", "ahead")


def _descend_lcp_intervals(
    intervals: DataFrame, level: DataFrame, width: int
) -> DataFrame:
    """Extend each suffix's LCP depth by the blocks of ``width`` lines that it shares with an earlier suffix.

    ``intervals`` holds the current ``depth`` and the interval's ``earliest`` position; suffixes missing from it are
    still at the root. The earliest suffix of a deeper interval has either stopped at this depth or is also the
    earliest of the current interval, so no other suffixes need to be checked.
    """
    blocks = _leading_block_ranks(level, width)
    earliest_suffixes = intervals.selectExpr(
        "earliest AS position", "depth", "earliest"
    ).distinct()
    members = (
        intervals.drop("stretch")
        .unionByName(earliest_suffixes)
        .withColumn("reached", F.expr("position + depth"))
    )
    continuations = blocks.filter("position > stretch").withColumnRenamed(
        "position", "reached"
    )
    root_suffixes = blocks.selectExpr("*", "0L AS depth", "-1L AS earliest")
    child_key = {
        "parent": "earliest",
        "depth": f"depth + taken * {width}L",
        "path": "slice(ahead, 1, taken)",
    }
    extensions = materialize_compactly(
        members.join(continuations, "reached")
        .drop("reached")
        .unionByName(root_suffixes)
        .selectExpr("*", "explode(sequence(1, size(ahead))) AS taken")
        .selectExpr(
            "stretch",
            "position",
            *(f"{value} AS {name}" for name, value in child_key.items()),
        ),
        like=level,
    )
    children = extensions.groupBy(*child_key).agg(
        F.min("position").alias("earliest"), F.count("*").alias("size")
    )
    deeper_intervals = lookup_join(
        extensions, children.filter("size > 1"), child_key, where="earliest < position"
    )
    # A deeper interval is a subset of its parent, so its earliest position is never smaller.
    by_suffix = (
        deeper_intervals.select(*intervals.columns)
        .unionByName(intervals)
        .groupBy("stretch", "position")
    )
    return by_suffix.agg(
        F.max("depth").alias("depth"), F.max("earliest").alias("earliest")
    )


def deepest_lcp_intervals(suffixes: SuffixArray) -> DataFrame:
    """Find the deepest LCP interval each suffix shares with an earlier one, omitting suffixes with no such match.

    Returns the suffix's ``stretch`` and ``position``, and the interval's ``depth`` and ``earliest`` position.
    """
    intervals = (
        suffixes.levels[0]
        .selectExpr("stretch", "position", "0L AS depth", "position AS earliest")
        .limit(0)
    )
    for k in reversed(range(0, len(suffixes.levels), _DIGITS_PER_STEP)):
        intervals = materialize_compactly(
            _descend_lcp_intervals(intervals, suffixes.levels[k], 2**k),
            like=suffixes.levels[k],
        )
    return intervals


def _maximal_runs(suffixes: SuffixArray, min_lines: int, min_chars: int) -> DataFrame:
    """Return deletable repeated runs, excluding any that are a suffix of a longer run starting one line earlier."""
    lines = suffixes.levels[0]
    running_chars = F.sum("chars").over(_stretch_window())
    running_text_lines = F.count_if("has_text").over(_stretch_window())
    annotated_lines = lines.join(
        deepest_lcp_intervals(suffixes), ["stretch", "position"], "left"
    ).withColumns(
        {
            "chars_so_far": running_chars,
            "texts_so_far": running_text_lines,
            "is_maximal": F.col("depth")
            >= F.coalesce(F.lag("depth").over(_stretch_window()), F.lit(0)),
        }
    )
    end_totals = lines.select(
        F.col("position").alias("last"),
        running_chars.alias("chars_at_end"),
        running_text_lines.alias("texts_at_end"),
    )
    chars = F.expr("chars_at_end - chars_so_far + chars")
    has_text = F.expr("has_text OR texts_at_end > texts_so_far")
    runs = (
        annotated_lines.filter(F.col("is_maximal") & (F.col("depth") >= min_lines))
        .withColumn("last", F.expr("position + depth - 1"))
        .join(end_totals, "last")
        .filter(_is_deletable(chars, has_text, min_chars))
        .selectExpr(
            *DOCUMENT_KEY,
            "line_number AS first_line",
            "int(depth) AS n_lines",
            "earliest",
        )
    )
    sources = lines.selectExpr(
        "position AS earliest", "doc_id AS source_id", "line_number AS source_line"
    )
    return lookup_join(
        materialize_compactly(runs, like=lines), sources, "earliest"
    ).drop("earliest")


def repeated_line_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Return duplicate occurrences of maximal runs that meet ``min_lines`` and ``min_chars``, excluding formatting.

    Each duplicate has one row with its document key, zero-based ``first_line``, ``n_lines``, and the ``source_id`` and
    ``source_line`` of an earlier occurrence. A run is maximal if it cannot be extended in either direction; maximal
    runs may overlap. Newlines do not count as characters.
    """
    stretches = materialize(line_stretches(docs, min_lines, min_chars))
    distinct_stretches = materialize_compactly(
        deduplicate_stretches(stretches), like=stretches
    )
    is_first = "first.doc_id <=> doc_id AND first.text_hash = text_hash AND first.first_line = first_line"
    duplicate_stretches = lookup_join(
        stretches,
        distinct_stretches.drop("chars", "has_text"),
        "line_ids",
        where=f"NOT ({is_first})",
    ).selectExpr(
        *DOCUMENT_KEY,
        "first_line",
        "size(line_ids) AS n_lines",
        "first.doc_id AS source_id",
        "first.first_line AS source_line",
    )
    return duplicate_stretches.unionByName(
        _maximal_runs(SuffixArray.of(distinct_stretches), min_lines, min_chars)
    )


def _uncovered_lines(lines: Column, runs: Column) -> Column:
    """Return the lines not covered by any run. Runs must be sorted, and none may contain another."""

    def gap_before(index: Column) -> Column:
        previous_run = F.get(runs, index - 1)
        start = F.coalesce(
            previous_run["first_line"] + previous_run["n_lines"], F.lit(0)
        )
        end = F.coalesce(F.get(runs, index)["first_line"], F.size(lines))
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), gap_before))


def _count_covered_lines(runs: Column) -> Column:
    def add_run(acc: Column, run: Column) -> Column:
        end = run["first_line"] + run["n_lines"]
        return F.array(acc[0] + F.least(run["n_lines"], end - acc[1]), end)

    return F.aggregate(runs, F.array(F.lit(0), F.lit(0)), add_run)[0]


def _runs_by_document(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("first_line", "n_lines", "source_id", "source_line"))
    )
    repeated_runs = materialize_result(
        docs.sparkSession, lambda: repeated_line_runs(docs, min_lines, min_chars)
    )
    return repeated_runs.groupBy(*DOCUMENT_KEY).agg(sorted_runs.alias("runs"))


def _deduplicated_text() -> Column:
    deduplicated = let(
        F.split("row.text", "\n"),
        lambda lines: F.array_join(_uncovered_lines(lines, F.col("runs")), "\n"),
    )
    return F.when(F.isnull("runs"), F.col("row.text")).otherwise(deduplicated)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Remove from ``text`` every run of lines that occurs earlier in the corpus, ordered by id and then by line.

    By default, runs containing a letter or digit are removed regardless of length or frequency. Other runs need at
    least 50 characters, so a blank line or closing brace is only removed as part of a longer repeat. Increase
    ``min_lines`` or ``min_chars`` to keep short runs. Lines are split on ``\\n`` and must match exactly. The first
    occurrence of every line is kept. Adds ``n_removed_lines`` and ``removed_runs`` (see ``repeated_line_runs``).

    All rows are returned: a text with every line removed becomes empty, and a null text stays null. Rows with the
    same id and text count as one document, not as duplicates of each other, and all get the same result.
    """
    runs = F.coalesce("runs", F.array())
    removed_count = _count_covered_lines(runs).cast("bigint")
    document_runs = _runs_by_document(docs, min_lines, min_chars)
    return with_result_columns(
        docs,
        document_runs,
        text=_deduplicated_text(),
        n_removed_lines=removed_count,
        removed_runs=runs,
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no columns and drop documents that lose all their words."""
    docs_with_runs = join_findings(docs, _runs_by_document(docs, min_lines, min_chars))
    remaining = docs_with_runs.filter(
        F.isnull("runs") | _deduplicated_text().rlike(WORD_PATTERN)
    )
    return remaining.select(
        F.col("row").withField("text", _deduplicated_text()).alias("row")
    ).select("row.*")

"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Each text is split into fixed-size blocks, and a sort assigns each distinct block an integer id (its ``name``).
Adjacent ids are then paired and each pair gets a new id, until one is left. Two texts end with the same id at the same
tree height if and only if they are equal, so no hash collision, accidental or adversarial, can merge different
documents. The texts are shuffled once; each later pass handles half as many integers as the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    DOCUMENT_KEY,
    with_result_columns,
    document_key,
    earliest,
    is_first_occurrence,
    text_or_empty,
)
from rollcall.llm.expressions import WHITESPACE, let, without
from rollcall.llm.naming import assign_value_ids
from rollcall.operators.joins import lookup_join
from rollcall.storage.scratch import materialize, materialize_compactly

_PROBE_FRACTION = 0.01


def normalised_text() -> Column:
    """Return the text with ASCII whitespace removed, for comparison."""
    return without(text_or_empty(), WHITESPACE)


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each normalized text into one row per block. An empty text yields one empty block."""

    def split_bytes(content: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(content, start, block_bytes)
        )

    texts = docs.select(
        *document_key(),
        F.length(text_or_empty()).alias("code_points"),
        let(normalised_text().cast("binary"), split_bytes).alias("blocks"),
    )
    return texts.withColumn("parts", F.size("blocks")).select(
        *DOCUMENT_KEY,
        "code_points",
        "parts",
        F.posexplode_outer("blocks").alias("part", "value"),
    )


def _pairs(nodes: DataFrame) -> DataFrame:
    """Build the next tree level by pairing each even-indexed part with the following part, if any."""
    is_left = F.col("part") % 2 == 0
    parent_keys = F.expr("(parts + 1) div 2").alias("parts"), F.expr(
        "part div 2"
    ).alias("part")
    left = F.max(F.when(is_left, F.col("name")))
    right = F.max(F.when(~is_left, F.col("name")))
    return nodes.groupBy(*DOCUMENT_KEY, "code_points", *parent_keys).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
        F.sum(F.when(is_left, F.col("repeats"))).alias("repeats"),
    )


def text_identities(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return one row per document key, with a ``height`` and ``name`` that uniquely identify its normalized text.

    ``code_points`` is the length of the original text and ``repeats`` is the number of rows with that key. Names are
    only comparable within a single result.
    """
    blocks = _split_into_blocks(docs, block_bytes).withColumn(
        "repeats", F.lit(1).cast("bigint")
    )
    levels = [
        materialize(
            assign_value_ids(
                blocks,
                _split_into_blocks(docs.sample(_PROBE_FRACTION, seed=0), block_bytes),
            )
        )
    ]
    while not (unmerged := levels[-1].filter("parts > 1")).isEmpty():
        sampled = unmerged.filter(
            F.xxhash64(*DOCUMENT_KEY) % round(1 / _PROBE_FRACTION) == 0
        )
        levels.append(
            materialize_compactly(
                assign_value_ids(_pairs(unmerged), _pairs(sampled)), like=unmerged
            )
        )
    roots = (
        level.filter("parts = 1").withColumn("height", F.lit(height))
        for height, level in enumerate(levels)
    )
    grouped_roots = reduce(DataFrame.unionByName, roots).groupBy(
        *DOCUMENT_KEY, "code_points", "height", "name"
    )
    return grouped_roots.agg(F.sum("repeats").alias("repeats"))


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row. Texts differing only in whitespace are duplicates.

    Each group keeps the row with the most code points, with ties broken by lowest id. Null, empty and blank texts
    form one group. Identical rows all count towards ``group_size``, and at most one of them is kept.
    ``keep_id`` is null if the kept row has a null id.
    """
    identities = materialize(text_identities(docs, block_bytes))
    groups = identities.groupBy("height", "name").agg(
        earliest(-F.col("code_points")).alias("keeper"),
        F.sum("repeats").alias("group_size"),
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("text_hash") == F.col("keeper.text_hash")
    )
    findings = lookup_join(identities, groups, ["height", "name"]).select(
        *DOCUMENT_KEY,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_canonical.alias("stays"),
    )
    is_kept = F.col("stays") & is_first_occurrence()
    return with_result_columns(
        docs,
        findings,
        keep_id=F.col("keep_id"),
        group_size=F.col("group_size"),
        kept=is_kept,
    )

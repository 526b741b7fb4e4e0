"""Distributed BPE encoding by tree merge, and decoding.

A long text is split into fixed-size leaves, possibly mid-word, and the leaves are encoded in parallel on different
tasks. Adjacent nodes are then merged level by level. Only the tokens near a boundary can be wrong, so a window around
it is re-encoded, doubling in size until it matches the tokens of both sides exactly. A book or a text without spaces
therefore costs no task much more time than one leaf, and gets the same ids as if it were encoded in one piece.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import to_list_array, text_slices
from rollcall.llm.codec import Codec, broadcast_codec
from rollcall.llm.corpus import DOCUMENT_KEY, document_key, text_or_empty
from rollcall.session import get_shuffle_partitions
from rollcall.storage.scratch import materialize

_INITIAL_WINDOW_CHARS = 256
_MIN_MATCHING_TOKENS = 16


def _tokens_to_replace(
    node_ids: np.ndarray, edge_ids: list[int], window_ids: list[int], covers_node: bool
) -> int | None:
    """Return how many of a node's tokens at the boundary to replace from the window, or None on a mismatch.

    All ids are ordered towards the boundary. ``edge_ids`` encodes only the node's part of the window. Its outer third
    may be affected by the window cutoff and its inner third by the boundary, so the middle third must match in all
    three encodings.
    """
    if covers_node:
        return len(edge_ids)
    third = len(edge_ids) // 3
    if third < _MIN_MATCHING_TOKENS or window_ids[: 2 * third] != edge_ids[: 2 * third]:
        return None
    return (
        len(edge_ids) - third
        if np.array_equal(node_ids[third - len(edge_ids) :], edge_ids[third:])
        else None
    )


def concat_token_ids(
    codec: Codec, left_text: str, left: np.ndarray, right_text: str, right: np.ndarray
) -> np.ndarray:
    """Return the token ids of two concatenated texts, given the ids of each text encoded separately."""
    window_chars = _INITIAL_WINDOW_CHARS
    while True:
        tail = left_text[-window_chars:]
        head = right_text[:window_chars]
        tail_ids, head_ids, window_ids = map(
            codec.encode_text, (tail, head, tail + head)
        )
        trim_left = _tokens_to_replace(
            left, tail_ids, window_ids, len(tail) == len(left_text)
        )
        trim_right = _tokens_to_replace(
            right[::-1], head_ids[::-1], window_ids[::-1], len(head) == len(right_text)
        )
        if trim_left is not None and trim_right is not None:
            boundary_ids = window_ids[
                len(tail_ids) - trim_left : len(window_ids) - len(head_ids) + trim_right
            ]
            return np.concatenate(
                (
                    left[: len(left) - trim_left],
                    np.array(boundary_ids, np.int32),
                    right[trim_right:],
                )
            )
        window_chars *= 2


def _with_token_ids(
    df: DataFrame,
    get_codec: Callable[[], Codec],
    columns: list[str],
    decoded: bool = False,
) -> DataFrame:
    """Return ``columns`` plus the token ids of each text. Results are yielded in slices to bound worker memory."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                ids = get_codec().encode(batch["text"][text_slice])
                result = batch[text_slice].select(columns).append_column("ids", ids)
                yield (
                    result.append_column("decoded", get_codec().decode(ids))
                    if decoded
                    else result
                )

    schema = f"{df.select(*columns).schema.toDDL()}, ids array<int>{', decoded string' if decoded else ''}"
    return df.mapInArrow(encode_batches, schema)


def _split_into_leaves(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Split each distinct document into leaves and repartition them. Combining marks stay with their base character."""
    # Without a possessive quantifier, Java recurses at every switch between BMP characters and surrogate pairs.
    chunks = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{leaf_chars}}}+\p{{M}}*"), 0
    )
    leaves = (
        texts.select(*document_key(), chunks.alias("leaves"))
        .withColumn("nodes", F.size("leaves"))
        .select(
            *DOCUMENT_KEY, "nodes", F.posexplode_outer("leaves").alias("node", "text")
        )
    )
    repartitioned = leaves.repartition(
        get_shuffle_partitions(texts.sparkSession), *DOCUMENT_KEY, "node"
    )
    return repartitioned.groupBy(*leaves.columns).agg(F.count("*").alias("repeats"))


def _merge_tree_level(nodes: DataFrame, get_codec: Callable[[], Codec]) -> DataFrame:
    """Merge sibling nodes into the next tree level. Roots need no further merging, so their text is set to null."""

    def merge_pair(pair: pa.ListScalar) -> np.ndarray:
        sides = [
            (child["text"].as_py(), child["ids"].values.to_numpy()) for child in pair
        ]
        return (
            concat_token_ids(get_codec(), *sides[0], *sides[1])
            if len(sides) == 2
            else sides[0][1]
        )

    @F.arrow_udf("array<int>")
    def merge_pairs(pairs: pa.Array) -> pa.Array:
        return to_list_array([merge_pair(pair) for pair in pairs])

    parent_keys = F.expr("(nodes + 1) div 2").alias("nodes"), F.expr(
        "node div 2"
    ).alias("node")
    children = F.sort_array(F.collect_list(F.struct("node", "text", "ids"))).alias(
        "halves"
    )
    text = F.when(F.col("nodes") > 1, F.array_join("halves.text", ""))
    parents = nodes.groupBy(*DOCUMENT_KEY, "repeats", *parent_keys).agg(children)
    return parents.withColumns({"text": text, "ids": merge_pairs("halves")}).drop(
        "halves"
    )


def _with_decoded(df: DataFrame, get_codec: Callable[[], Codec]) -> DataFrame:
    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    ids = F.filter(
        F.coalesce(F.col("ids").cast("array<int>"), F.array()),
        lambda token_id: token_id >= 0,
    )
    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids))


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = 32_768,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, plus the decoded text if ``decoded`` is true.

    Texts that fit in one leaf are encoded without a shuffle. The leaf size never affects the ids. Null and empty
    texts produce an empty array, and duplicate rows are preserved.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_file)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    fits_leaf = F.length("text") <= leaf_chars
    leaves = _split_into_leaves(texts.filter(~fits_leaf), leaf_chars)
    levels = [materialize(_with_token_ids(leaves, get_codec, leaves.columns))]
    while not (unmerged := levels[-1].filter("nodes > 1")).isEmpty():
        levels.append(materialize(_merge_tree_level(unmerged, get_codec)))
    roots = reduce(DataFrame.unionByName, levels).filter("nodes = 1")
    long_docs = roots.select(
        "doc_id", "ids", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select("doc_id", "ids")
    short_docs = _with_token_ids(
        texts.filter(fits_leaf), get_codec, ["doc_id"], decoded
    )
    return short_docs.unionByName(
        _with_decoded(long_docs, get_codec) if decoded else long_docs
    )


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ``ids``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null
    array decodes to an empty string.
    """
    return _with_decoded(df, broadcast_codec(df.sparkSession, tokenizer_file))

"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Spark counts chunks by length, ``packing_plan`` turns that small histogram into length combinations, and Spark assigns
chunks to their slots. The plan is global, so packing efficiency is the same on a cluster as on a single machine.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.batches import to_list_array, text_slices
from rollcall.llm.codec import broadcast_codec
from rollcall.llm.corpus import text_or_empty
from rollcall.llm.packing_plan import Lengths, plan_sequences
from rollcall.operators.joins import lookup_join
from rollcall.session import get_shuffle_partitions
from rollcall.storage.scratch import materialize

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_CHUNK_ORDER = ("doc_id", "piece", "start", "ids_crc32")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)
_SALTS_PER_TASK = 2


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    doc_indices = []
    chunk_indices = []
    starts = []
    chunks = []
    for doc_index, document in enumerate(encoded):
        token_ids = np.append(document.values.to_numpy(), np.int32(eos_id))
        boundaries = (
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
        )
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            doc_indices.append(doc_index)
            chunk_indices.append(chunk_index)
            starts.append(start)
            chunks.append(token_ids[start:end])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": pa.array(chunk_indices, pa.int32()),
            "start": starts,
            "length": [len(chunk) for chunk in chunks],
            "ids_crc32": [zlib.crc32(chunk.astype("<u4")) for chunk in chunks],
            "ids": to_list_array(chunks),
        }
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 1024,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of ``capacity`` tokens, with the remainder first.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (checksum of the token ids as little-endian 32-bit integers), and ``ids`` if ``with_ids``
    is set. A null or empty text yields one single-token chunk. Each input row is treated as a separate document, even
    if its id is null or duplicated.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                chunks = _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    get_codec().encode(batch["text"][row_slice]),
                    eos_id,
                    capacity,
                )
                yield chunks if with_ids else chunks.drop_columns("ids")

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_batches, f"{_CHUNK_SCHEMA}, ids array<int>" if with_ids else _CHUNK_SCHEMA
    )


def _build_slot_table(plan: Counter[Lengths]) -> pa.Table:
    """Map each length in each combination to the range of ranks it is assigned among chunks of that length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * num_sequences,
                    first_sequence,
                    offset,
                    per_sequence,
                )
            )
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add a dense, zero-based ``sequence_id`` and an ``offset`` in that sequence to the output of ``chunk_documents``.

    Chunks of each length are salted and ranked in parallel, with ranks offset by the counts of preceding salts. This
    keeps full-length chunks, often half of the total, from all landing in one task. Ties are broken by id, so reruns
    are deterministic.
    """
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(chunks.sparkSession)
    salted = materialize(chunks).withColumn(
        "lane", F.pmod(F.xxhash64(*_CHUNK_ORDER), F.lit(num_salts))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_counts = materialize(
        salted.groupBy("length", "lane").count().withColumn("lane_start", rank_offset)
    )
    histogram = dict(salt_counts.groupBy("length").sum("count").collect())
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(*_CHUNK_ORDER)
    )
    return (
        lookup_join(salted, salt_counts, ["length", "lane"], even=True)
        .withColumn("rank", F.col("lane_start") + rank_in_salt - 1)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            *chunks.columns,
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 1024,
    with_ids: bool = True,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and assign each chunk a sequence and offset."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_file, eos_id, capacity, with_ids), capacity
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )

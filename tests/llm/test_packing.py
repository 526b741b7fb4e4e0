"""Test packing plans against best-fit decreasing, and that documents can be recovered from packed sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.llm.codec import tokenizer_path
from rollcall.llm.packing import assemble_sequences, pack_documents
from rollcall.llm.packing_plan import fill_best_fit, plan_sequences
from rollcall.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, packing_layout
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
)
from tests.support.compare import collect_row_counts


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space_per_bin = []
    for length in sorted(lengths, reverse=True):
        free_space = min(
            (space for space in free_space_per_bin if space >= length), default=capacity
        )
        if free_space < capacity:
            free_space_per_bin.remove(free_space)
        free_space_per_bin.append(free_space - length)
    return len(free_space_per_bin)


def expected_pieces(rows, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    chunks = Counter()
    for doc_id, text, *_ in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT,
        ]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks[
                doc_id,
                chunk_index,
                start,
                end - start,
                zlib.crc32(np.array(ids[start:end], "<u4")),
            ] += 1
    return chunks


def count_gapless_sequences(chunks: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_plan_assigns_every_chunk_and_is_no_worse_than_best_fit(lengths):
    plan = plan_sequences(Counter(lengths), 30)
    assert sorted(
        length for sequence in plan.elements() for length in sequence
    ) == sorted(lengths)
    assert all(sum(sequence) <= 30 for sequence in plan)
    assert (
        plan.total()
        <= count_best_fit_bins(lengths, 30)
        == fill_best_fit(Counter(lengths), 30).total()
    )


def test_plan_beats_best_fit_by_filling_gaps_with_pairs_and_triples():
    length_counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert plan_sequences(length_counts, 100) == {
        (51, 26, 23): 6 * 10**9,
        (27, 27, 23, 23): 3 * 10**9,
    }
    assert fill_best_fit(length_counts, 100).total() == 11 * 10**9


def test_plan_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        plan_sequences({11: 1}, 10)


def test_packing_round_trips_edge_case_rows(session):
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(),
        (500, " a" * 63),
        (501, " a" * 64),
        *((n, make_text(rng.randrange(50), n)) for n in range(300)),
    ]
    docs_df = with_clashing_columns(documents(session, rows))
    packed_df = pack_documents(
        docs_df, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT, capacity=64
    )
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected_pieces(rows, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(chunks, 64)
    assert all(
        sequences[chunk.sequence_id][chunk.offset :][: chunk.length] == chunk.ids
        for chunk in chunks
    )

    repacked_df = pack_documents(
        documents(session, rows[::-1]),
        tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
        64,
        False,
    )
    assert collect_row_counts(repacked_df) == collect_row_counts(packed_df.drop("ids"))


def test_empty_input(session):
    assert (
        pack_documents(
            documents(session, []), tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
        ).count()
        == 0
    )


def test_sample_layout_is_complete_and_no_worse_than_best_fit(
    spark, sample_dir, sample_texts
):
    chunks = packing_layout(spark, sample_dir).collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected_pieces(
        sample_texts.items(), 1024
    )
    assert count_gapless_sequences(chunks, 1024) <= count_best_fit_bins(
        [chunk.length for chunk in chunks], 1024
    )

"""Test the statistical properties of sketches, and near-duplicate clusters against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from rollcall.llm.queries import near_duplicates
from rollcall.llm.similarity_sketch import Banding, shingle_sets, similarity_sketch
from rollcall.llm.verification import intersection_sizes
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
    words,
)
from tests.support.compare import collect_row_counts


def reference_shingles(text: str) -> set[tuple[bytes, ...]]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def deduplicate_all_pairs(texts: dict[int, str], threshold_pct: int) -> Counter:
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return Counter(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    )


def apply_random_edits(
    tokens: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edit_indices = rng.sample(range(len(tokens)), n_edits)
    return [
        f"edit{rng.random()}" if i in edit_indices else token
        for i, token in enumerate(tokens)
    ]


def test_hashed_shingles_match_reference_sizes_and_intersections():
    texts = [
        "",
        " \n",
        "a",
        "A\tb",
        "a b",
        "b a",
        "a b c d e",
        " A B C D E f ",
        "É b",
        "é b",
        "x " * 9,
        "a b\x1cc",
    ]
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), 5)]
    reference = [reference_shingles(text) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]


@pytest.mark.parametrize("size", [1, 5, 1000])
def test_sketch_fills_all_bins_and_estimates_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(1), []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, 3 * size, np.uint64)
        left_sketch = similarity_sketch(hashes[: 2 * size], 128)
        right_sketch = similarity_sketch(hashes[size:], 128)
        assert len(set(left_sketch.tolist())) == 128
        assert np.array_equal(
            np.minimum(left_sketch, right_sketch), similarity_sketch(hashes, 128)
        )
        estimates.append(np.mean(left_sketch == right_sketch))
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.01)
    assert np.std(estimates) <= 1.15 * (2 / 9 / 128) ** 0.5


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_banding_meets_target_false_negative_rate(similarity):
    banding = Banding.for_similarity(similarity, 1e-6)
    assert (1 - similarity**banding.rows) ** banding.bands <= 1e-6


def test_intersection_sizes_are_exact_for_rare_and_common_elements():
    rng = random.Random(1)
    sets = [
        {*rng.sample(range(5000), 2500), *rng.sample(range(-3000, 0), 200)}
        for _ in range(50)
    ]
    sizes = intersection_sizes(pa.array(map(list, sets)))
    assert all(
        sizes[a, b] == sizes[b, a] == len(sets[a] & sets[b])
        for a, b in combinations(range(50), 2)
    )


@pytest.mark.parametrize("sets_per_block", [8, 512])
def test_clusters_match_all_pairs_regardless_of_block_size(
    session, monkeypatch, sets_per_block
):
    monkeypatch.setattr("rollcall.llm.near_dedup._SETS_PER_BLOCK", sets_per_block)
    rng = random.Random(1)
    base_words = words(100, 1)
    shared_prefix = make_text(150, 2)
    texts = [
        " ".join(apply_random_edits(base_words, rng.randint(1, 4), rng))
        for _ in range(150)
    ]
    texts += [
        f"{shared_prefix} {make_text(rng.randint(10, 40), 10 + i)}" for i in range(80)
    ]
    texts += [make_text(60, 3)] * 100
    edited_words = words(120, 4)
    texts += [
        " ".join(edited_words := apply_random_edits(edited_words, 2, rng))
        for _ in range(12)
    ]
    rng.shuffle(texts)
    marked_df = mark_near_duplicates(documents(session, enumerate(texts)))
    assert collect_row_counts(
        marked_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == deduplicate_all_pairs(dict(enumerate(texts)), 80)


def test_keeps_one_row_per_cluster_with_edge_cases(session):
    rows = [(2, "Two words"), (1, "two\nWORDS"), (None, "two words"), (3, "words two")]
    docs_df = with_clashing_columns(documents(session, [*rows, *make_edge_case_rows()]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        {row[:2] for row in [rows[1], rows[3], *make_edge_case_rows()]}
    )


def test_empty_input(session):
    assert mark_near_duplicates(documents(session, [])).count() == 0


def test_sample_corpus_matches_all_pairs(spark, sample_dir, sample_texts):
    assert collect_row_counts(
        near_duplicates(spark, sample_dir)
    ) == deduplicate_all_pairs(sample_texts, 85)

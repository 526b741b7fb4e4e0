"""Shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

The probability that two sketches match in a coordinate is their sets' Jaccard similarity, with the same Chernoff
bounds as independent MinHashes. Computing t coordinates for a set of size n costs O(n + t log t) instead of O(n t).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.batches import Words, hash_strings, to_list_array, splitmix64

SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>"

_MAX_SKETCH_SIZE = 320
_ROUND_BITS = 16
_EMPTY = np.iinfo(np.uint64).max
_SEEDS = splitmix64(np.arange(1, 2**_ROUND_BITS, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are candidates if their sketches match in all ``rows`` of any band."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_probability: float) -> "Banding":
        """Choose the longest bands (fewest false positives) that meet ``miss_probability`` at this similarity."""

        def bands_needed(rows: int) -> int:
            return (
                math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows)))
                if similarity < 1
                else 1
            )

        rows = max(
            (
                rows
                for rows in range(1, 17)
                if rows * bands_needed(rows) <= _MAX_SKETCH_SIZE
            ),
            default=1,
        )
        return cls(bands_needed(rows), rows)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band of the set's sketch, or an empty array for an empty set."""
        if not len(shingles):
            return shingles
        coordinates = splitmix64(similarity_sketch(shingles, self.bands * self.rows))
        return (
            (coordinates * _SEEDS[: len(coordinates)])
            .reshape(self.bands, self.rows)
            .sum(axis=1)
        )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words forms a single shingle, and a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = np.append(
        hash_strings(words.distinct)[words.codes], np.zeros(width, np.uint64)
    )
    shingle_hashes = sum(
        word_hashes[offset : offset + len(words.codes)] * _SEEDS[offset]
        for offset in range(width)
    )
    for start, end in pairwise(words.bounds.tolist()):
        if 0 < end - start < width:
            yield (word_hashes[start:end] * _SEEDS[: end - start]).sum(keepdims=True)
        else:
            sorted_hashes = np.sort(shingle_hashes[start : max(start, end - width + 1)])
            yield np.delete(
                sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            )


def similarity_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum hash value in each of ``size`` bins for a non-empty set.

    Each round hashes every shingle to a bin and a value, with earlier rounds producing smaller values. Bins are
    random for the first ``size`` rounds; each later round assigns all shingles to one bin in turn, so none stays
    empty. Once all bins are filled, later rounds cannot change them. Small sets process several rounds per batch.
    """
    sketch = np.full(size, _EMPTY, np.uint64)
    rounds_per_batch = math.ceil(size * (math.log(size) + 2) / len(shingles))
    for first_round in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            first_round, min(first_round + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = splitmix64(shingles ^ _SEEDS[rounds])
        bins = np.where(rounds < size, (hashes & 0xFFFFFF) * size >> 24, rounds % size)
        values = rounds << (64 - _ROUND_BITS) | hashes >> _ROUND_BITS
        np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
        if sketch.max() < _EMPTY:
            break
    return sketch


def sketch_texts(texts: pa.Array, width: int, banding: Banding) -> pa.StructArray:
    """Return a ``SKETCH_TYPE`` struct per text: its shingle count, a digest of its shingle set and its LSH buckets."""
    sets = list(shingle_sets(texts, width))
    buckets = to_list_array(
        [banding.buckets(shingles).view(np.int64) for shingles in sets]
    )
    columns = [
        pa.array(map(len, sets), pa.int64()),
        pa.array(sha256(shingles).digest() for shingles in sets),
        buckets,
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])


def full_sets(texts: pa.Array, width: int) -> pa.ListArray:
    return to_list_array(
        [shingles.view(np.int64) for shingles in shingle_sets(texts, width)]
    )

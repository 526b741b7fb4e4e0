"""Quality classifier trained on graded ratings, using ordinal regression on hashed text features.

The features are a text's lowercased words, the length and suffix of each word, the rate of consecutive repeated
words, and a log-scale length bucket. They are computed on the executors for both training and scoring.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import Words, apply_text_udf, hash_strings, splitmix64
from rollcall.llm.corpus import sample_graded_texts
from rollcall.llm.ordinal import (
    FEATURES_TYPE,
    OrdinalModel,
    fit_ordinal_model,
    sparse_rows,
)

FEATURE_BITS = 16

_WIDTH = 2**FEATURE_BITS
_SUFFIX_CHARS = 2
_REPETITION_FEATURE_INDEX = _WIDTH - 1
_LENGTH_WEIGHT = 0.1


def hashed_features(texts: pa.Array) -> pa.StructArray:
    """Return a sparse feature vector per text. Values are sqrt(count / word count), so length does not dominate."""
    words = Words.of(texts)
    word_counts = np.diff(words.bounds)
    row_indices = np.repeat(np.arange(len(texts)), word_counts)
    suffixes = pc.utf8_slice_codeunits(
        words.distinct, -_SUFFIX_CHARS
    ).dictionary_encode()
    feature_hashes = (
        hash_strings(pc.utf8_lower(words.distinct)),
        splitmix64(hash_strings(suffixes.dictionary))[suffixes.indices.to_numpy()],
        splitmix64(pc.utf8_length(words.distinct).to_numpy().astype(np.uint64)),
    )
    keys = [
        row_indices * _WIDTH + (hashes % _WIDTH).astype(np.int64)[words.codes]
        for hashes in feature_hashes
    ]
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(row_indices, prepend=-1) == 0
    )
    unique_keys, counts = np.unique(
        np.concatenate(
            [*keys, row_indices[is_repeat] * _WIDTH + _REPETITION_FEATURE_INDEX]
        ),
        return_counts=True,
    )
    row_offsets = np.searchsorted(unique_keys, np.arange(len(texts) + 1) * _WIDTH)
    length_buckets = (2 * np.log2(word_counts + 1)).astype(np.int64)
    return sparse_rows(
        row_offsets + np.arange(len(row_offsets)),
        np.insert(unique_keys % _WIDTH, row_offsets[:-1], length_buckets),
        np.sqrt(
            np.insert(
                counts / word_counts[unique_keys // _WIDTH],
                row_offsets[:-1],
                _LENGTH_WEIGHT,
            )
        ),
    )


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, max_ratings: int = 10_000, penalty: float = 0.1
) -> OrdinalModel:
    """Train the model on at most ``max_ratings`` rows of doc_id and ``grade`` (an integer, higher is better).

    Ratings that contain a null or reference an unknown document are ignored, and a document rated twice gets the
    lower grade. With fewer than two distinct grades, the model always predicts the observed grade, or 0 if none.
    """
    labelled = sample_graded_texts(docs, ratings, max_ratings)
    examples = labelled.withColumn(
        "features", apply_text_udf(labelled, hashed_features, FEATURES_TYPE)
    )
    return fit_ordinal_model(examples, _WIDTH, penalty)


def grade_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, ``expected_grade``, ``tail_probability`` and ``kept`` to every row.

    The tail probability is P(grade >= ``min_grade``), and ``kept`` is true when it is at least ``min_probability``.
    Null texts are treated as empty. Each row is scored on its text alone, without a shuffle.
    """
    score = apply_text_udf(
        docs, lambda texts: model.scores(hashed_features(texts)), "double"
    )
    tail_probability = model.at_least(F.col("quality_score"), min_grade)
    return docs.withColumn("quality_score", score).withColumns(
        {
            "expected_grade": model.expected_grade(F.col("quality_score")),
            "tail_probability": tail_probability,
            "kept": tail_probability >= min_probability,
        }
    )

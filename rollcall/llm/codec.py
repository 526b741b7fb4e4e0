"""Executor-side BPE tokenizer that caches the encoding of each distinct word and decodes in batches."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rollcall.llm.batches import hash_strings, ship_library

# UTF-8 lead bytes of the Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_REMEMBERED_BYTES = 48 * 2**20
_SLOTS = 2**23
_WORDS_PER_CALL = 1000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordCache:
    """Cache of token ids by word, stored in Arrow arrays that use a quarter of the memory of a dict.

    Rows are looked up by word hash and checked against the stored word, so a collision only causes a re-encode.
    """

    def __init__(self):
        self._rows = np.zeros(_SLOTS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    @property
    def is_full(self) -> bool:
        return self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES

    def ids_of(
        self, words: pa.StringArray, encode: Callable[[pa.StringArray], pa.ListArray]
    ) -> pa.ListArray:
        slots = hash_strings(words) % _SLOTS
        rows = self._rows[slots]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        misses = words.filter(is_miss)
        rows[is_miss] = self._rows[slots[is_miss]] = len(self._words) + np.arange(
            len(misses)
        )
        encoded = [
            encode(misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(rows)


class Codec:
    """Produces the same ids as the ``tokenizers`` library, without added special tokens, truncation or padding.

    The tokenizer must pre-tokenize into words before merging, as byte-level and word-level BPE do: no token may
    span a space that precedes a word. Special token text in the input is encoded as that special token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._specials = self._tokenizer.get_added_tokens_decoder()
        special_lead_bytes = [
            token.content.encode()[0] for token in self._specials.values()
        ]
        self._starts_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *special_lead_bytes]
        )
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )
        self._known = _WordCache()

    def encode_text(self, text: str) -> list[int]:
        """Encode a single text directly with the tokenizer, bypassing the word cache."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids. The input must not contain nulls."""
        words, offsets = self._cut(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        if self._known.is_full:
            self._known = _WordCache()
        ids = self._known.ids_of(dict_encoded.dictionary, self._encode_words).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Out-of-vocabulary ids are skipped."""
        flat_ids = ids.flatten()
        if self._tokenizer.decoder is not None or (
            pc.max(flat_ids).as_py() or 0
        ) >= len(self._tokens):
            return pa.array(
                [self._tokenizer.decode(row, False) for row in ids.to_pylist()],
                pa.string(),
            )
        offsets = ids.offsets.to_numpy()
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], self._tokens.take(flat_ids)),
            " ",
        )

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts before each space that precedes a word. Return the words and each text's offset into them."""
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        text_bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        is_split = np.zeros(len(text_bytes) + 1, bool)
        is_split[offsets - offsets[0]] = True
        spaces = np.flatnonzero(text_bytes[:-1] == ord(" "))
        is_split[
            spaces[self._starts_word[text_bytes[spaces + 1]] & ~is_split[spaces + 1]]
        ] = True
        splits = np.flatnonzero(is_split).astype(np.int32) + offsets[0]
        return pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), data
        ), np.searchsorted(splits, offsets)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, joined by a special token if none contains it, since one call is much cheaper than many."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for separator_id, token in self._specials.items():
            if not (token.lstrip or token.rstrip or token.single_word):
                ids = np.array(
                    self.encode_text(token.content.join([*word_list, ""])), np.int32
                )
                if len(word_ends := np.flatnonzero(ids == separator_id)) == len(
                    word_list
                ):
                    offsets = np.append(
                        0, word_ends - np.arange(len(word_ends))
                    ).astype(np.int32)
                    return pa.ListArray.from_arrays(offsets, ids[ids != separator_id])
        return pa.array(map(self.encode_text, word_list), pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def _get_worker_codec(definition: str) -> Codec:
    """Return this worker's cached codec. Tokenizer parallelism defaults to off, as Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(definition)


def broadcast_codec(spark: SparkSession, path: str) -> Callable[[], Codec]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's codec."""
    ship_library(spark.sparkContext)
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _get_worker_codec(definition.value)

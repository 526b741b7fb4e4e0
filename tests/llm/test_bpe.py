"""Test BPE encoding against the tokenizers library applied to unsplit texts."""

import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.llm import codec as codec_module
from rollcall.llm.bpe import concat_token_ids, decode_ids, encode_documents
from rollcall.llm.codec import Codec, tokenizer_path
from rollcall.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
)
from tests.support.compare import collect_row_counts

FRAGMENTS = [
    *" \n\t\r\x1c\x85   　'!<|>1aΣİ😀漢́가\x00",
    *(
        "  ",
        " the",
        "ing",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|END",
        "é",
    ),
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, PACKING_TOKENIZER])
def tokenizer_file(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def codec(tokenizer_file) -> Codec:
    return Codec(Path(tokenizer_file).read_text(encoding="utf-8"))


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def concatenate_encoded(codec: Codec, left: str, right: str) -> list[int]:
    left_ids, right_ids = (
        np.array(ids, np.int32)
        for ids in codec.encode(pa.array([left, right])).to_pylist()
    )
    return concat_token_ids(codec, left, left_ids, right, right_ids).tolist()


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encode_and_decode_match_reference(codec, library, texts):
    expected = [ids_of(library, text) for text in texts]
    ids = codec.encode(pa.array(["sliced off ", *texts])[1:])
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        library.decode(row, skip_special_tokens=False) for row in expected
    ]


def test_word_cache_overflow_and_collisions_do_not_affect_encoding(
    tokenizer_file, library, monkeypatch
):
    monkeypatch.setattr(codec_module, "_SLOTS", 7)
    monkeypatch.setattr(codec_module, "_REMEMBERED_BYTES", 20_000)
    codec = Codec(Path(tokenizer_file).read_text(encoding="utf-8"))
    for seed in range(10):
        assert codec.encode(pa.array([make_text(300, seed)])).to_pylist() == [
            ids_of(library, make_text(300, seed))
        ]


def test_concat_matches_full_encoding_at_random_split_points(codec, library):
    rng = random.Random(1)
    for _ in range(400):
        text = "".join(
            rng.choice(FRAGMENTS) * rng.choice([1] * 30 + [2, 50, 300])
            for _ in range(120)
        )
        split_index = rng.randrange(len(text))
        assert concatenate_encoded(
            codec, text[:split_index], text[split_index:]
        ) == ids_of(library, text)


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", " ", "\n", "0", "'s", "漢", "<|endoftext|>"]
)
def test_concat_expands_window_when_tokens_do_not_resynchronize(codec, library, unit):
    text = f"{make_text(100, 1)}{unit * 1500}{make_text(100, 2)}"
    for split_index in range(len(text) // 2, len(text) // 2 + 5):
        assert concatenate_encoded(
            codec, text[:split_index], text[split_index:]
        ) == ids_of(library, text)


def test_concat_reencodes_only_small_window_for_text_without_spaces(
    codec, library, monkeypatch
):
    left, right = (make_text(3000, seed).replace(" ", "") for seed in (1, 2))
    encoded = [np.array(ids_of(library, half), np.int32) for half in (left, right)]
    window_sizes = []
    original_encode = codec.encode_text
    monkeypatch.setattr(
        codec,
        "encode_text",
        lambda text: window_sizes.append(len(text)) or original_encode(text),
    )
    assert concat_token_ids(
        codec, left, encoded[0], right, encoded[1]
    ).tolist() == ids_of(library, left + right)
    assert max(window_sizes) <= 512


def test_tree_encoding_matches_reference_on_edge_cases(
    session, tokenizer_file, library
):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 20_001),
        (2, "x" * 9998 + "a" + "̖" * 900 + "́"),
        (3, " " * 20_001),
    ]
    rows += [(4, "a😀" * 15_000), *[(None, make_text(5000, 1))] * 2]
    docs_df = with_clashing_columns(documents(session, rows))
    encoded_rows = encode_documents(
        docs_df, tokenizer_file, leaf_chars=10_000, decoded=True
    ).collect()
    expected = [(row[0], tuple(ids_of(library, row[1]))) for row in rows]
    assert Counter((row.doc_id, tuple(row.ids)) for row in encoded_rows) == Counter(
        expected
    )
    assert all(
        row.decoded == library.decode(row.ids, skip_special_tokens=False)
        for row in encoded_rows
    )


def test_byte_level_encoding_round_trips(session):
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    rows = [(1, "😀 two  spaces\r\n<|endoftext|>"), (2, "")]
    decoded_df = decode_ids(
        encode_documents(documents(session, rows), tokenizer_file), tokenizer_file
    )
    assert collect_row_counts(decoded_df, "doc_id", "decoded") == Counter(rows)


def test_decode_skips_null_and_unknown_ids(session, tokenizer_file, library):
    ids_df = session.createDataFrame(
        [(None,), ([None, -1, 300, 10**6],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df, tokenizer_file).collect()] == [
        "",
        library.decode([300]),
    ]


def test_empty_input(session):
    assert (
        encode_documents(
            documents(session, []), tokenizer_path(WORD_TOKENIZER), decoded=True
        ).count()
        == 0
    )


def test_round_trip_report_matches_reference(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text in sample_texts.items():
        ids = ids_of(tokenizer, text)
        outputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id,
            len(ids),
            *(sha256(output.encode()).hexdigest() for output in outputs),
        ] += 1
    assert collect_row_counts(bpe_round_trip(spark, sample_dir)) == expected

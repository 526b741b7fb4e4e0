"""All keys and passwords in these tests are synthetic."""

import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rollcall.llm.corpus import read_documents
from rollcall.llm.queries import secrets
from rollcall.llm.secret_scan import (
    BASE_KINDS,
    RandomnessModel,
    find_secrets,
    generate_training_tokens,
    redact_secrets,
    train_randomness_model,
)
from tests.llm.support import documents, make_edge_case_rows, with_clashing_columns
from tests.support.compare import get_executed_plan, collect_row_counts

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
IDENTIFIERS = (
    "getElementsByTagName AbstractSingletonProxyFactoryBean internationalization maximum_number_of_retries "
    "DEFAULT_CONNECTION_TIMEOUT background-color-secondary src/main/resources/templates parseHttpResponseHeaders "
    "Donaudampfschifffahrt convertUtf8ToUnicode read_parquet_with_schema UnsupportedOperationException"
).split()


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> RandomnessModel:
    return train_randomness_model(
        generate_training_tokens(read_documents(spark, sample_dir))
    )


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_flagged_tokens(session, model: RandomnessModel, tokens: list[str]) -> list[str]:
    scanned_df = find_secrets(documents(session, enumerate(tokens)), model)
    return [row.text for row in scanned_df.filter(F.size("secret_spans") > 0).collect()]


def test_base_spans_equal_leftmost_regex_matches(session, model):
    fragments = [
        *" \"':=\n😀Kſ",
        "token",
        "SECRET",
        "Api_Key",
        "passwd: ",
        "token=",
        "AKIA",
        "ABCD1234",
        "0123abcd" * 2,
    ]
    rng = random.Random(1)
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(500)]
    rows += [
        *make_edge_case_rows(),
        (500, "😀 token=abcdefgh " * 5000),
        (501, "f" * 200_000),
    ]
    scanned_rows = find_secrets(
        with_clashing_columns(documents(session, rows)), model
    ).collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        assert [
            tuple(span)[:3] for span in row.secret_spans if span.base
        ] == find_reference_spans(row.text or "")


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_detects_unseen_random_keys_without_context(session, model, alphabet):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 40))) for _ in range(200)]
    assert len(get_flagged_tokens(session, model, keys)) >= 0.95 * len(keys)


def test_does_not_flag_identifiers_or_plain_numbers(session, model):
    assert (
        get_flagged_tokens(session, model, [*IDENTIFIERS, "4111111111111111", "-" * 40])
        == []
    )


def test_model_learns_randomness_from_training_labels(session):
    rows = [("abababab", True), ("cdcdcdcd", False)] * 50 + [
        (None, True),
        ("x", None),
        ("", True),
        ("é😀", False),
    ]
    model = train_randomness_model(
        session.createDataFrame(rows, "token string, is_random boolean")
    )
    assert get_flagged_tokens(session, model, ["ab" * 10, "cd" * 10]) == ["ab" * 10]


def test_uses_only_patterns_when_training_data_is_empty(session):
    model = train_randomness_model(generate_training_tokens(documents(session, [])))
    assert get_flagged_tokens(
        session, model, ["q7Zx9Lw2Vb8Kd3Rt6Yp1", "token=abcdefgh"]
    ) == ["token=abcdefgh"]
    assert find_secrets(documents(session, []), model).count() == 0


def test_redaction_masks_overlapping_spans_once(session, model):
    rows = [
        (1, f"😀 token = {'9f3a' * 10}, q7Zx9Lw2Vb8Kd3Rt6Yp1"),
        (2, None),
        (None, "plain"),
    ]
    redacted_df = redact_secrets(documents(session, rows), model)
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(
        [(1, "😀 [SECRET], [SECRET]"), (2, None), (None, "plain")]
    )


def test_report_matches_reference_without_python_udfs_or_shuffles(
    spark, sample_dir, sample_texts
):
    report_df = secrets(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))
    rows = report_df.collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = find_reference_spans(sample_texts[row.doc_id])
        digest = sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        assert row[1:-1] == (
            *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
            digest,
        )
        assert bool(row.spans) == bool(spans)

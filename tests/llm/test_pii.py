"""Test PII detection and redaction. All addresses and numbers are synthetic or examples from the relevant standards."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.pii import (
    BASE_KINDS,
    find_personal_data,
    personal_spans,
    redact_personal_data,
)
from rollcall.llm.queries import personal_data
from tests.llm.support import documents, make_edge_case_rows, with_clashing_columns
from tests.support.compare import get_executed_plan, collect_row_counts


def passes_luhn(item: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", item)][::-1]
    checksum = sum(
        sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda item: max(map(int, item.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda item: 9 <= len(re.findall("[0-9]", item)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"@.+- ()a0é😀\n",
    "1",
    "25",
    "256",
    "4111",
    "1111",
    "0000",
    "x.org",
    "1.2",
    "10.0.0.1",
    "+1 555 ",
    "٣",
]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_equal_leftmost_regex_matches(text):
    assert [
        span[:3] for span in personal_spans(text) if span[3]
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "kind", "item"),
    [
        ("see https://example.org/users/sam.", "url", "https://example.org/users/sam"),
        ("at FTP://sam:pw@files/x today", "url", "FTP://sam:pw@files/x"),
        ("from 2001:db8::8a2e:370:7334, twice", "ipv6", "2001:db8::8a2e:370:7334"),
        ("lives at 221 Old Baker Street now", "street", "221 Old Baker Street"),
        ("IBAN: DE89 3704 0044 0532 0130 00.", "iban", "DE89 3704 0044 0532 0130 00"),
        ("my account number is 1234-5678, thanks", "account", "1234-5678"),
        ("Social Security No. 123-45-6789", "ssn", "123-45-6789"),
        ("passport X1234567 expired", "passport", "X1234567"),
        ("Tel: (030) 555-0100!", "local_phone", "(030) 555-0100"),
    ],
)
def test_context_keywords_and_url_schemes_yield_exact_spans(text, kind, item):
    assert [
        (span_kind, text[start:end], is_base)
        for span_kind, start, end, is_base in personal_spans(text)
    ] == [(kind, item, False)]


@pytest.mark.parametrize(
    "text",
    [
        "see https://example.org/about, at 12:30:45, or std::vector and a::b",
        "IBAN: DE89 3704 0044 0532 0130 01",
        "on account of 12 Angry Men, version 2.0.1, SSN 000-12-3456, hotel 5550100",
        "300.1.1.1 and @handle and 4111 1111 1111 1112",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert personal_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "1 ",
        "a@",
        "+1",
        "+1   ",
        "a:",
        "ab",
        "http://",
        "tel:(",
        "tel: (((((",
    ],
)
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    personal_spans(unit * 100_000 + ".1.1.1")


def test_detects_spans_per_row_with_edge_cases(session):
    rows = [
        *make_edge_case_rows(),
        (1, "😀 write to sam@example.org"),
        (None, "call +1 (555) 010-0199"),
    ]
    pii_df = find_personal_data(with_clashing_columns(documents(session, rows)))
    spans = [
        (row.doc_id, *span) for row in pii_df.collect() for span in row.personal_spans
    ]
    assert pii_df.count() == len(rows)
    assert spans == [(1, "email", 11, 26, True), (None, "phone", 5, 22, True)]
    assert "Exchange" not in get_executed_plan(pii_df)
    assert find_personal_data(documents(session, [])).count() == 0


def test_redaction_merges_overlapping_spans(session):
    rows = [(1, "😀 4111111111111111@example.org, 10.0.0.1"), (2, None), (3, "plain")]
    expected = [(1, "😀 [PERSONAL], [PERSONAL]"), (2, None), (3, "plain")]
    assert collect_row_counts(
        redact_personal_data(documents(session, rows)), "doc_id", "text"
    ) == Counter(expected)


def test_report_matches_reference_regex_search(spark, sample_dir, sample_texts):
    expected = Counter()
    for doc_id, text in sample_texts.items():
        spans = find_reference_spans(text)
        digest = sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
            digest,
        ] += 1
    assert (
        collect_row_counts(personal_data(spark, sample_dir).drop("spans")) == expected
    )

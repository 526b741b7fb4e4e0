"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, plus signs, digits, URL schemes and keywords that
precede an identifier. Small parsers expand left and right from each anchor to find the match boundaries, then validate
the match. Each parser resumes after its previous match, so scanning takes linear time and reads most text only once.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import apply_text_udf
from rollcall.llm.expressions import let
from rollcall.llm.spans import SPANS_TYPE, mask_spans

BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)
_PERSONAL_URL = re.compile(
    r"://[^/]*@|/~\w|/(?:users?|profiles?|people)/\w|[?&](?:e?mail|user\w*|phone|name)=",
    re.I,
)


def _extract_digits(item: str) -> list[int]:
    return [int(character) for character in item if character in string.digits]


def _is_ipv4(item: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in item.split(".")
    )


def _is_ipv6(item: str) -> bool:
    """Validate an IPv6 address, rejecting short forms like ``a::b`` that are far more likely to be source code."""
    try:
        ipaddress.IPv6Address(item)
    except ValueError:
        return False
    return sum(map(bool, item.split(":"))) >= 3


def _is_card_number(item: str) -> bool:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(item)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_iban(item: str) -> bool:
    """Validate the ISO 7064 checksum: with the first four characters moved to the end, the number is 1 modulo 97."""
    iban = item.replace(" ", "")
    return (
        len(iban) >= 15
        and int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
        % 97
        == 1
    )


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda item: min_digits <= len(_extract_digits(item)) <= max_digits


@dataclass(frozen=True)
class _Parser:
    """Parser for one PII kind: expand left from an anchor over ``leftwards`` characters, match ``shape``, validate.

    If the pattern has a capture group, only that group is reported, which keeps context keywords out of the span.
    """

    kind: str
    anchors: tuple[str, ...]
    shape: re.Pattern
    is_valid: Callable[[str], object] = bool
    leftwards: str = ""

    def expand(self, text: str, start: int, min_start: int) -> re.Match | None:
        while start > min_start and text[start - 1] in self.leftwards:
            start -= 1
        return self.shape.match(text, start)


def _keyword_parser(
    kind: str,
    keywords: tuple[str, ...],
    pattern: str,
    is_valid: Callable[[str], object] = bool,
) -> _Parser:
    """Build a parser for a value after a keyword such as "account", optionally separated by "no." or "number is"."""
    prefix = rf"\b(?i:(?:{'|'.join(keywords)})\.?(?: (?:number|no\.?|id))?(?: is)?)[ :#=]{{1,4}}"
    return _Parser(
        kind, keywords, re.compile(rf"{prefix}({pattern})(?![0-9A-Za-z])"), is_valid
    )


_PARSERS = (
    _Parser(
        "email",
        ("@",),
        re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        leftwards=string.ascii_letters + string.digits + "._%+-",
    ),
    _Parser(
        "ip",
        tuple(f"{digit}." for digit in string.digits),
        re.compile(r"[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        leftwards=string.digits,
    ),
    _Parser(
        "card",
        tuple(string.digits),
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    _Parser(
        "phone",
        ("+",),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(9, 15),
    ),
    _Parser(
        "url",
        ("http://", "https://", "ftp://", "sftp://", "ssh://"),
        re.compile(r"""\b[A-Za-z]+://[^\s<>"']*[\w/=]"""),
        _PERSONAL_URL.search,
    ),
    _Parser(
        "ipv6",
        tuple(f"{digit}:" for digit in string.hexdigits),
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
        _is_ipv6,
        leftwards=string.hexdigits,
    ),
    _Parser(
        "street",
        tuple(f"{digit} " for digit in string.digits),
        re.compile(
            r"\b[0-9]{1,5}(?: [A-Z][a-z]+){1,3} (?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive)\b"
        ),
        leftwards=string.digits,
    ),
    _keyword_parser(
        "iban",
        ("iban", "account"),
        r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?",
        _is_iban,
    ),
    _keyword_parser(
        "account",
        ("account", "acct"),
        r"[0-9](?:[ -]?[0-9])++",
        _digit_count_validator(6, 20),
    ),
    _keyword_parser(
        "ssn",
        ("ssn", "social security"),
        r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}",
    ),
    _keyword_parser(
        "passport", ("passport",), r"[0-9A-Z]{6,9}", _digit_count_validator(5, 9)
    ),
    _keyword_parser(
        "local_phone",
        ("telephone", "tel", "phone", "mobile", "fax"),
        r"[(0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(7, 15),
    ),
)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps the common case variants of each anchor to its length and parser indices."""
    parsers_by_anchor = defaultdict(list)
    for index, parser in enumerate(_PARSERS):
        variants = {
            case(anchor)
            for anchor in parser.anchors
            for case in (str, str.upper, str.title, str.capitalize)
        }
        for variant in variants:
            parsers_by_anchor[variant].append(index)
    automaton = ahocorasick.Automaton()
    for anchor, parser_indices in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return a text's PII spans, ordered by start and then kind. Matches that fail validation are not rescanned."""
    spans, resume_offsets = [], [0] * len(_PARSERS)
    for last_index, (length, parser_indices) in _build_anchor_automaton().iter(text):
        anchor_start = last_index + 1 - length
        for index in parser_indices:
            parser = _PARSERS[index]
            min_start = resume_offsets[index]
            if anchor_start >= min_start and (
                match := parser.expand(text, anchor_start, min_start)
            ):
                resume_offsets[index] = match.end()
                start, end = match.span(match.lastindex or 0)
                if parser.is_valid(text[start:end]):
                    spans.append((start, index, end, parser.kind))
    return [
        (kind, start, end, kind in BASE_KINDS) for start, _, end, kind in sorted(spans)
    ]


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.array([personal_spans(text) for text in texts.to_pylist()], _SPANS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_spans`` column with the PII detected in each row.

    The base kinds are email addresses, IPv4 addresses, Luhn-valid card numbers and phone numbers with a country
    code. The other kinds are url (containing a login, profile path or personal query parameter), ipv6 and street,
    plus iban, account, ssn, passport and local_phone, which require a preceding keyword. Null and empty texts have
    no spans. Rows are scanned independently, without a shuffle, so ids and duplicates do not affect the result.
    """
    return docs.withColumn(
        "personal_spans", apply_text_udf(docs, _find_spans_batch, SPANS_TYPE)
    )


def redact_personal_data(docs: DataFrame, mask: str = "[PERSONAL]") -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects in each text with ``mask``. Null texts stay null."""
    spans = apply_text_udf(docs, _find_spans_batch, SPANS_TYPE)
    return docs.withColumn(
        "text", let(spans, lambda detected: mask_spans(F.col("text"), detected, mask))
    )

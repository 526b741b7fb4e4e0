"""Secret detection with regex patterns and character-level Markov models, using only DataFrame operations.

One first-order Markov model is trained on random strings and another on ordinary words and identifiers. A long
token that is much more likely under the first model is flagged as a key, even without a preceding keyword.
Training is an aggregation into a fixed-size table; scanning is a projection that needs no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import bounded_sample, text_or_empty
from rollcall.llm.expressions import array_sum, let, running_totals
from rollcall.llm.spans import mask_spans
from rollcall.session import get_shuffle_partitions

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Patterns for credential assignments (e.g. password=...), cloud access key ids and long hexadecimal keys.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = r"[0-9a-f]{32,}"
MIN_ASSIGNED_CHARS = 8

# Character classes used in keys and identifiers, and the pattern for candidate tokens that the models score.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"

_BIGRAMS = tuple(product(ALPHABET, repeat=2))
_ENTRY_BYTES = 6


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random versus ordinary text for each character bigram over ``ALPHABET``."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, that a token of ``ALPHABET`` characters is random.

        The lookup table is passed to Spark as one literal with fixed-width entries to avoid thousands of expressions.
        """
        table = F.lit(
            "".join(f"{ratio:{_ENTRY_BYTES}.2f}" for ratio in self.log_ratios).encode()
        )

        def lookup_log_ratio(bigram_index: Column) -> Column:
            return (
                F.substring(table, bigram_index * _ENTRY_BYTES + 1, _ENTRY_BYTES)
                .cast("string")
                .cast("double")
            )

        return array_sum(
            F.transform(_bigram_indices(token), lookup_log_ratio), "double"
        )


def _bigram_indices(token: Column) -> Column:
    """Return the index in ``_BIGRAMS`` of each pair of adjacent characters."""

    def encode_bigrams(codes: Column) -> Column:
        return F.transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, i: codes[i] * len(ALPHABET) + code,
        )

    return let(
        F.transform(
            F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char) - 1
        ),
        encode_bigrams,
    )


def _transition_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate P(next | previous) as the average of character-level and class-level probabilities.

    Smoothing by character class prevents near-zero probabilities for bigrams missing from the samples.
    """
    probabilities = {}
    for sources in CHARACTER_CLASSES:
        totals = {
            targets: 1 + sum(counts[a, b] for a in sources for b in targets)
            for targets in CHARACTER_CLASSES
        }
        priors = {
            b: n / sum(totals.values()) / len(targets)
            for targets, n in totals.items()
            for b in targets
        }
        for a in sources:
            row_sum = sum(counts[a, b] for b in ALPHABET)
            for b, prior in priors.items():
                probabilities[a, b] = (
                    prior
                    + (counts[a, b] + prior * len(ALPHABET)) / (row_sum + len(ALPHABET))
                ) / 2
    return probabilities


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to rows of ``token`` and ``is_random``.

    Rows with nulls or characters outside ``ALPHABET`` are ignored. Unless both labels are present, the model
    scores every token as zero. Only the bigram counts are collected to the driver.
    """
    valid_samples = samples.filter(
        F.isnotnull("is_random") & (F.translate("token", ALPHABET, "") == "")
    )
    bigrams = valid_samples.select(
        "is_random", F.explode(_bigram_indices(F.col("token"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram_index, count in (
        bigrams.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][_BIGRAMS[bigram_index]] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(_BIGRAMS))
    random_probs = _transition_probabilities(counts[True])
    ordinary_probs = _transition_probabilities(counts[False])
    return RandomnessModel(
        tuple(
            math.log(random_probs[bigram] / ordinary_probs[bigram])
            for bigram in _BIGRAMS
        )
    )


def generate_training_tokens(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic training rows for an unlabelled corpus from at most ``max_documents`` documents.

    Each pair of adjacent words yields one ordinary token, in a common identifier style, and one random token,
    the pair's digest in a common key encoding.
    """
    texts = bounded_sample(
        docs.select("doc_id", "text"), max_documents, "doc_id", "text"
    )
    pairs = texts.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    ).select(
        F.explode(
            F.regexp_extract_all(
                F.lower("text"), F.lit("(?<![a-z])[a-z]++[^a-z]++[a-z]+"), 0
            )
        ).alias("pair")
    )
    hashed = pairs.selectExpr(
        "split(pair, '[^a-z]+') AS words",
        "sha2(pair, 256) AS digest",
        "crc32(pair) AS lot",
    )
    first = F.col("words")[0]
    second = F.col("words")[1]
    number = (F.col("lot") % 97).cast("string")
    identifiers = (
        F.concat(first, second),
        F.upper(F.concat(first, second)),
        F.concat(first, F.initcap(second)),
        F.concat(F.initcap(first), F.initcap(second)),
        F.concat(first, F.initcap(second), number),
        F.concat_ws("_", first, second),
        F.upper(F.concat_ws("_", first, second)),
        F.concat_ws("-", first, second),
        F.concat_ws("/", first, number, second),
    )
    base64 = F.rtrim(F.base64(F.unhex("digest")), F.lit("="))
    alphanumeric = F.translate(base64, "+/", "")
    keys = (
        F.col("digest"),
        F.upper("digest"),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
        F.translate(alphanumeric, string.digits, ""),
    )

    def choose_style(styles: tuple[Column, ...]) -> Column:
        return F.elt((F.col("lot") % len(styles) + 1).cast("int"), *styles)

    labelled_tokens = F.stack(
        F.lit(2),
        choose_style(identifiers),
        F.lit(False),
        choose_style(keys),
        F.lit(True),
    )
    return hashed.select(labelled_tokens.alias("token", "is_random"))


def _match_spans(
    kind: str,
    text: Column,
    pattern: str,
    is_valid: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the leftmost non-overlapping matches as (start, kind index, end), optionally filtered by ``is_valid``.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )

        def to_span(match: Column, end: Column) -> Column:
            start = end - F.length(match)
            kind_index = F.lit(KINDS.index(kind))
            span = F.struct(
                start.cast("int").alias("start"),
                kind_index.alias("kind"),
                end.cast("int").alias("end"),
            )
            return F.when(is_valid(match), span) if is_valid else span

        return F.when(
            F.size(matches) > 0, F.array_compact(F.zip_with(matches, ends, to_span))
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def secret_spans(text: Column, model: RandomnessModel, min_log_ratio: float) -> Column:
    """Return the spans of all ``KINDS`` in a non-null text, ordered by start and then kind."""

    def is_long_enough(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_random(token: Column) -> Column:
        is_number_or_known_key = token.rlike(
            f"^(?:[^A-Za-z]+|{ACCESS_KEY_PATTERN}|{HEX_KEY_PATTERN})$"
        )
        return ~is_number_or_known_key & (
            model.log_likelihood_ratio(token) >= min_log_ratio
        )

    def resolve_kind(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["kind"]]
        is_base = span["kind"] < len(BASE_KINDS)
        bounds = span["start"].alias("start"), span["end"].alias("end")
        return F.struct(kind.alias("kind"), *bounds, is_base.alias("base"))

    spans = F.concat(
        _match_spans("assign", text, ASSIGNMENT_PATTERN, is_long_enough),
        _match_spans("access", text, ACCESS_KEY_PATTERN),
        _match_spans("hex", text, HEX_KEY_PATTERN),
        _match_spans("random", text, CANDIDATE_PATTERN, is_random),
    )
    return F.transform(F.sort_array(spans), resolve_kind)


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 8.0
) -> DataFrame:
    """Add a ``secret_spans`` column with the secrets detected in each row.

    The base kinds are whole assignments of eight or more characters to a name such as password, access key ids,
    and 32 or more hexadecimal digits. Kind ``random`` is any other token of 16 or more characters that contains a
    letter and has a log-likelihood ratio of at least ``min_log_ratio``. Null and empty texts have no spans. Rows are
    scanned independently, so ids and duplicates do not affect the result.
    """
    return docs.withColumn(
        "secret_spans", secret_spans(text_or_empty(), model, min_log_ratio)
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 8.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in each text with ``mask``. Null texts stay null."""
    spans = secret_spans(text_or_empty(), model, min_log_ratio)
    return docs.withColumn(
        "text", let(spans, lambda detected: mask_spans(F.col("text"), detected, mask))
    )

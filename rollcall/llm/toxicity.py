"""Lexicon-based toxicity scoring, using Aho-Corasick matching on normalised, deobfuscated text.

A text's raw score is the weighted sum of its term matches, excluding those inside an exception phrase, with
square-root length normalisation. A lexicon can be handwritten or trained on labelled documents in any language.
"""

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import apply_text_udf
from rollcall.llm.corpus import sample_graded_texts
from rollcall.llm.ordinal import (
    FEATURES_TYPE,
    OrdinalModel,
    fit_ordinal_model,
    sparse_rows,
)
from rollcall.storage.scratch import materialize

# Maps each Latin letter to its Cyrillic, Greek and Latin homoglyphs. A 1 or a capital I can represent
# either i or l, so both letters are normalised to i.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒьЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һҺнНΗ",
    "i": "іІιΙıӏlL",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak substitutions: digits and symbols used in place of letters.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}
# Allowlist of harmless phrases that contain an otherwise toxic word.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

_SUBSTITUTION_SYMBOLS = "@$"
_SUBSTITUTION_TABLE = str.maketrans(SUBSTITUTIONS)
_SUBSTITUTION_PATTERN = re.compile(r"[0-9@$]")
_OBFUSCATED_WORD_PATTERN = re.compile(r"(?<!\S)[^\s0-9@$]*+[0-9@$]\S*")
_INVISIBLE = 0
_SHORT_TEXT_WORDS = 100
_STEM_WILDCARD = "*"
_STEM_CHARS = 6
_MIN_TOXIC_TEXTS = 3
_MIN_LIFT = 8


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A text whose raw score equals ``threshold`` has a toxicity of 0.5.

    A term ending in ``*`` is a stem and matches any suffix. If a word matches several terms, their weights are summed.
    """

    weights: Mapping[str, float]
    threshold: float
    exceptions: Sequence[str] = EXCEPTIONS


@cache
def _build_folding_table() -> np.ndarray:
    """Map each code point to a lowercase letter, a digit or symbol, the ``_INVISIBLE`` sentinel, or a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), "<u4")
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LMN" or chr(code_point) in _SUBSTITUTION_SYMBOLS:
            table[code_point] = ord(chr(code_point).lower()[0])
        elif category == "Cf":
            table[code_point] = _INVISIBLE
    for letter, homoglyphs in HOMOGLYPHS.items():
        table[[ord(character) for character in homoglyphs]] = ord(letter)
    return table


def _deobfuscate(match: re.Match) -> str:
    """Decode leetspeak in a word. Numbers are preserved, and trailing symbols are stripped as punctuation."""
    word = match[0].rstrip(_SUBSTITUTION_SYMBOLS)
    return word.translate(_SUBSTITUTION_TABLE) if any(map(str.isalpha, word)) else word


def folded_words(text: str) -> list[str]:
    """Split text into lowercase words, normalising homoglyphs and leetspeak and removing invisible characters.

    Accents are preserved because they distinguish harmless words from offensive ones in many languages.
    """
    codes = _build_folding_table()[
        np.frombuffer(unicodedata.normalize("NFKC", text).encode("utf-32-le"), "<u4")
    ]
    folded = codes[codes != _INVISIBLE].tobytes().decode("utf-32-le")
    return (
        _OBFUSCATED_WORD_PATTERN.sub(_deobfuscate, folded)
        if _SUBSTITUTION_PATTERN.search(folded)
        else folded
    ).split()


class _Matcher:
    """Matches all terms and exceptions in one pass. Patterns are padded with spaces to enforce word boundaries."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := folded_words(phrase):
                pattern = f" {' '.join(words)}{'' if phrase.endswith(_STEM_WILDCARD) else ' '}"
                self._automaton.add_word(pattern, (len(pattern), term_id))
        self._automaton.make_automaton()

    def _terms_in(self, words: list[str]) -> Iterator[int]:
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        exception_end = -1
        for _, is_term, end, term_id in sorted(
            (end - length, i is not None, end, i) for end, (length, i) in matches
        ):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield term_id

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Return a sparse vector of length-normalised term frequencies for each text."""
        offsets, indices, values = [0], [], []
        for words in map(folded_words, texts.to_pylist()):
            term_counts, scale = (
                Counter(self._terms_in(words)),
                (1 + len(words) / _SHORT_TEXT_WORDS) ** -0.5,
            )
            indices.extend(term_counts)
            values.extend(count * scale for count in term_counts.values())
            offsets.append(len(indices))
        return sparse_rows(offsets, indices, values)


def _words_and_stems(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and stems. Stems group word forms too rare to score individually."""

    def with_stems(words: set[str]) -> list[str]:
        return [
            *words,
            *{
                word[:_STEM_CHARS] + _STEM_WILDCARD
                for word in words
                if len(word) >= _STEM_CHARS
            },
        ]

    return pa.array(
        [with_stems(set(folded_words(text))) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _candidate_terms(labelled_docs: DataFrame, max_terms: int) -> list[str]:
    """Return terms that are strongly overrepresented in toxic texts, ordered by descending lift."""
    label_counts = Counter(dict(labelled_docs.groupBy("grade").count().collect()))
    vocabulary = apply_text_udf(labelled_docs, _words_and_stems, "array<string>")
    terms = labelled_docs.select("grade", F.explode(vocabulary).alias("term"))
    term_counts = terms.groupBy("term").agg(
        F.sum("grade").alias("toxic"), F.sum(1 - F.col("grade")).alias("clean")
    )
    lift = (
        F.col("toxic")
        / (F.col("clean") + 0.5)
        * (label_counts[0] / max(label_counts[1], 1))
    )
    candidates = term_counts.filter(
        (F.col("toxic") >= _MIN_TOXIC_TEXTS) & (lift >= _MIN_LIFT)
    )
    return [
        row.term
        for row in candidates.orderBy(lift.desc(), "term").limit(max_terms).collect()
    ]


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 30_000,
    max_terms: int = 20_000,
    exceptions: Sequence[str] = EXCEPTIONS,
    penalty: float = 0.01,
) -> Lexicon:
    """Train a lexicon of up to ``max_terms`` terms on up to ``max_labels`` rows of doc_id and ``toxic`` (0 or 1).

    Candidate words and stems are selected from per-label counts. Logistic regression then fits their weights
    jointly, so ordinary words in a heavily duplicated toxic text share its weight instead of each receiving all of it.
    Null labels are ignored. Unless both classes are present, the lexicon is empty and scores every text 0.
    """
    grades = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("grade")
    )
    labelled_docs = materialize(sample_graded_texts(docs, grades, max_labels))
    terms = _candidate_terms(labelled_docs, max_terms)
    features = apply_text_udf(labelled_docs, _Matcher(terms, exceptions), FEATURES_TYPE)
    model = fit_ordinal_model(
        labelled_docs.withColumn("features", features), len(terms), penalty
    )
    weights = {
        term: weight
        for term, weight in zip(terms, model.weights.tolist(), strict=True)
        if weight > 0
    }
    return Lexicon(weights, min(model.thresholds, default=np.inf), exceptions)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the ``toxic_evidence`` (raw score) and ``toxicity`` (probability from 0 to 1) columns.

    Null and empty texts get a raw score of 0, like any text with no matches. Rows are scored independently,
    so no shuffle is needed.
    """
    matcher = _Matcher(lexicon.weights, lexicon.exceptions)
    model = OrdinalModel(
        np.array(list(lexicon.weights.values()), float), (0, 1), (lexicon.threshold,)
    )
    raw_score = apply_text_udf(
        docs, lambda texts: model.scores(matcher(texts)), "double"
    )
    probability = model.at_least(F.col("toxic_evidence"), 1)
    return docs.withColumn("toxic_evidence", raw_score).withColumn(
        "toxicity", probability
    )

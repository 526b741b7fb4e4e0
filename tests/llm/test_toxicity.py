"""The insults and their obfuscated variants in these tests are synthetic."""

import math
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall.llm.queries import toxicity_scores
from rollcall.llm.toxicity import Lexicon, folded_words, learn_lexicon, score_toxicity
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_text,
    table,
    with_clashing_columns,
)
from tests.support.compare import collect_row_counts

LABELS = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"idiot": 4.0, "loser": 3.0, "trash": 2.0, "shut up": 1.0}, threshold=2.5
)


@pytest.mark.parametrize(
    "disguise",
    ["IDIOT!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "𝐢𝐝𝐢𝐨𝐭", "id​io­t", "(idiot$$$)"],
)
def test_normalizes_obfuscated_words(disguise):
    assert folded_words(disguise) == ["idiot"]


def test_normalization_preserves_numbers_and_accents():
    assert folded_words("455 año $cum 1o$er") == [
        "455",
        "año",
        "scum",
        *folded_words("loser"),
    ]


def test_cyrillic_normalization_is_case_insensitive():
    assert folded_words("ВРАГ ночь") == folded_words("враг НОЧЬ")


def test_stem_matches_only_word_prefixes_outside_exceptions(session):
    texts = ["idiot", "ID10TS", "so idiotic", "antidiotic", "idiot proof", "idio"]
    scored_df = score_toxicity(
        documents(session, enumerate(texts)), Lexicon({"idiot*": 4.0}, threshold=2.5)
    )
    assert {row.text for row in scored_df.collect() if row.toxic_evidence} == set(
        texts[:3]
    )


def test_learned_stem_matches_unseen_word_form(session):
    word_forms = {
        n: f"grawlix{suffix}"
        for n, suffix in enumerate(["", "es", "ed", "ing", "er", "ish", "ly", "ful"])
    }
    docs_df = documents(
        session,
        [(n, f"{make_text(30, n)} {word_forms.get(n, '')}") for n in range(100)],
    )
    lexicon = learn_lexicon(
        docs_df,
        session.createDataFrame(
            [(n, int(n in word_forms)) for n in range(100)], LABELS
        ),
    )
    unseen_df = documents(
        session, [(1, f"{make_text(30, 500)} grawlixness"), (2, make_text(30, 500))]
    )
    assert {
        row.doc_id: row.toxicity > 0.5
        for row in score_toxicity(unseen_df, lexicon).collect()
    } == {1: True, 2: False}


def test_evidence_is_length_normalized_weight_of_whole_terms_outside_exceptions(
    session,
):
    expected_weights = {
        "you 1d10t, you L0SER": 7,
        "idiot idiot": 8,
        "Shut\nup": 1,
        "idiotic closer": 0,
        "an idiot proof trash can": 0,
        "take out the trash you trash": 2,
        f"idiot {make_text(299, 1)}": 4,
    }
    for row in score_toxicity(
        documents(session, enumerate(expected_weights)), LEXICON
    ).collect():
        assert row.toxic_evidence == pytest.approx(
            expected_weights[row.text] / math.sqrt(1 + len(row.text.split()) / 100)
        )
        assert row.toxicity == pytest.approx(
            1 / (1 + math.exp(2.5 - row.toxic_evidence))
        )


def test_edge_case_rows_have_zero_evidence(session):
    scored_df = score_toxicity(
        with_clashing_columns(documents(session, make_edge_case_rows())), LEXICON
    )
    assert collect_row_counts(scored_df, "toxic_evidence") == {
        (0.0,): len(make_edge_case_rows())
    }


@pytest.mark.parametrize(
    "labels", [[], [(9003, 1), (9004, 1), (None, 0), (9000, None)]]
)
def test_toxicity_is_zero_when_training_data_lacks_a_class(session, labels):
    docs_df = with_clashing_columns(documents(session, make_edge_case_rows()))
    lexicon = learn_lexicon(
        docs_df, session.createDataFrame(labels, LABELS), exceptions=()
    )
    assert set(collect_row_counts(score_toxicity(docs_df, lexicon), "toxicity")) == {
        (0.0,)
    }
    assert score_toxicity(documents(session, []), lexicon).count() == 0


def test_learned_lexicon_classifies_held_out_texts_without_label_leakage(
    session, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    insults = ["grawlix", "jarns", "nittles", "quimp"]
    texts = {
        n: (
            f"{make_text(80, n)} {insults[n % 4]} {insults[n % 3]}"
            if n % 7 == 0
            else make_text(80, n)
        )
        for n in range(800)
    }
    labels = [
        {"doc_id": n, "quality": 1, "toxic": int((n % 7 == 0) != is_held_out(n))}
        for n in texts
    ]
    pq.write_table(table(texts.items()), tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    report = collect_row_counts(
        toxicity_scores(session, str(tmp_path)), "doc_id", "held_out", "predicted"
    )
    assert set(report) == {(n, is_held_out(n), int(n % 7 == 0)) for n in texts}


def test_held_out_sample_accuracy_meets_threshold(spark, sample_dir, sample_labels):
    held_out = [
        row
        for row in toxicity_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in sample_labels
    ]
    assert sum(
        row.predicted == sample_labels[row.doc_id]["toxic"] for row in held_out
    ) >= 0.92 * len(held_out)

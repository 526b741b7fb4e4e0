"""Test the pipeline end to end on a synthetic corpus that exercises every stage. The secret key in it is fake."""

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from rollcall.llm.codec import tokenizer_path
from rollcall.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from rollcall.storage.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_text,
    table,
    with_clashing_columns,
)
from tests.support.compare import collect_row_counts


def test_packed_tokens_reflect_every_cleaning_stage(spark):
    notice = make_text(20, 100)
    original = make_text(200, 4)
    rows = [
        (1, "too short"),
        (2, f"{make_text(50, 2)}\n{notice}"),
        (3, f"{notice}\n{make_text(50, 3)}"),
        (4, original),
        (5, original),
        (6, f"{original} changed"),
        (7, f"{make_text(50, 7)} token={'9f3a' * 10}"),
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, *make_edge_case_rows()]))
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    dropped_ids = []
    for _, stage in cleaning_stages:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in collect_row_counts(input_df, "doc_id")
                - collect_row_counts(docs_df, "doc_id")
            }
        )
    assert dropped_ids == [{1, 9000, 9001, 9002, 9007, None}, {5}, {6, 9005}, set()]
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    chunks = packing_stage(spark, docs_df, "").filter("doc_id < 9000").collect()
    assert all(chunk.ids[-1] == END_OF_DOCUMENT for chunk in chunks)
    texts = {chunk.doc_id: tokenizer.decode(chunk.ids[:-1]) for chunk in chunks}
    assert texts == {
        2: rows[1][1],
        3: make_text(50, 3),
        4: original,
        7: f"{make_text(50, 7)} [SECRET]",
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty()
    assert packed_df.columns[-3:] == ["ids", "sequence_id", "offset"]

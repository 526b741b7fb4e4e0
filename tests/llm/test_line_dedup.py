"""Test the suffix array, LCP intervals and line deduplication against brute-force implementations."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from rollcall.llm.line_dedup import (
    SuffixArray,
    deepest_lcp_intervals,
    drop_repeated_lines,
    deduplicate_stretches,
    line_stretches,
    remove_repeated_lines,
)
from rollcall.llm.queries import line_dedup
from tests.llm.support import documents, make_edge_case_rows, with_clashing_columns
from tests.support.compare import collect_row_counts


def deduplicate_brute_force(
    texts: dict[int, str], min_lines: int, min_chars: int
) -> Counter:
    seen_suffixes, result = {}, Counter()
    for doc_id in sorted(texts):
        lines, removed = texts[doc_id].split("\n"), set()
        for i, line in enumerate(lines):
            run = max(
                (
                    commonprefix([lines[i:], suffix])
                    for suffix in seen_suffixes.get(line, [])
                ),
                key=len,
                default=[],
            )
            content = "".join(run)
            is_formatting = len(content) < 50 and not any(map(str.isalnum, content))
            if (
                len(run) >= min_lines
                and len(content) >= min_chars
                and not is_formatting
            ):
                removed.update(range(i, i + len(run)))
            seen_suffixes.setdefault(line, []).append(lines[i:])
        result[
            doc_id,
            "\n".join(line for i, line in enumerate(lines) if i not in removed),
            len(removed),
        ] += 1
    return result


def make_overlapping_texts(seed: int) -> dict[int, str]:
    """Generate excerpts of a long text with few distinct lines, so that repeats nest and overlap at many depths."""
    rng = random.Random(seed)
    line_pool = ["", "a", "bb", "cccc"]
    base_lines = rng.choices(line_pool, k=90)
    texts = {
        0: "\n".join(["a"] * 21),
        70: "\n".join(base_lines),
        71: "\n".join(base_lines[3:]),
    }
    for doc_id in range(1, 60):
        start = rng.randrange(len(base_lines))
        lines = [
            *rng.choices(line_pool, k=rng.randrange(4)),
            *base_lines[start : start + rng.randrange(40)],
        ]
        lines.insert(rng.randint(0, len(lines)), f"only in {doc_id}")
        texts[doc_id] = "\n".join(lines)
    return texts


def test_suffix_array_is_sorted_and_lcp_intervals_find_longest_previous_match(session):
    suffix_array = SuffixArray.of(
        deduplicate_stretches(
            line_stretches(documents(session, make_overlapping_texts(1).items()))
        )
    )
    lines = {line.position: line for line in suffix_array.levels[0].collect()}
    suffixes = {
        position: [
            lines[position + offset].rank
            for offset in range(lines[position].lines_left)
        ]
        for (position,) in suffix_array.in_order().collect()
    }
    assert suffixes.keys() == lines.keys()
    assert list(suffixes.values()) == sorted(suffixes.values())

    expected = Counter()
    for position, suffix in suffixes.items():
        matches = [
            (len(commonprefix([suffix, other])), -i)
            for i, other in suffixes.items()
            if i < position
        ]
        depth, negated_earliest = max(matches, default=(0, 0))
        if depth:
            expected[position, depth, -negated_earliest] += 1
    assert (
        collect_row_counts(
            deepest_lcp_intervals(suffix_array), "position", "depth", "earliest"
        )
        == expected
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 0), (1, 21), (11, 0)])
def test_line_removal_matches_brute_force(session, min_lines, min_chars):
    texts = make_overlapping_texts(2)
    deduped_df = remove_repeated_lines(
        documents(session, texts.items()), min_lines, min_chars
    )
    assert collect_row_counts(
        deduped_df, "doc_id", "text", "n_removed_lines"
    ) == deduplicate_brute_force(texts, min_lines, min_chars)


def test_short_duplicate_line_is_kept_only_in_first_document(session):
    rows = [
        (doc_id, f"before {doc_id}\nRead more\nafter {doc_id}") for doc_id in range(40)
    ]
    expected = Counter(
        [
            rows[0],
            *((doc_id, f"before {doc_id}\nafter {doc_id}") for doc_id in range(1, 40)),
        ]
    )
    assert (
        collect_row_counts(
            drop_repeated_lines(documents(session, rows)), "doc_id", "text"
        )
        == expected
    )


def test_isolated_duplicates_are_removed_except_short_formatting_lines(session):
    repeated_lines = ["7", "漢", "é", "-" * 50, "}", ""]
    rows = [
        (
            doc_id,
            "\n".join(f"{line}\n{doc_id}.{i}" for i, line in enumerate(repeated_lines)),
        )
        for doc_id in (1, 2)
    ]
    deduped_df = remove_repeated_lines(documents(session, rows))
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [rows[0], (2, "2.0\n2.1\n2.2\n2.3\n}\n2.4\n\n2.5")]
    )


def test_preserves_edge_case_rows_and_records_source_of_removed_runs(session):
    notice = "All rights reserved.\n\nNo part may be copied without permission."
    rows = [
        (2, f"two\n{notice}\nend\n}}"),
        (1, f"}}\none\n{notice}"),
        (None, notice),
        (3, notice),
        (3, notice),
    ]
    docs_df = with_clashing_columns(documents(session, [*rows, *make_edge_case_rows()]))
    unchanged = Counter(row[:2] for row in [rows[1], *make_edge_case_rows()])

    deduped_rows = remove_repeated_lines(docs_df).collect()
    changed = Counter([(2, "two\nend\n}"), (None, ""), (3, ""), (3, "")])
    assert Counter(row[:2] for row in deduped_rows) == unchanged + changed
    assert [
        tuple(run)
        for row in deduped_rows
        if row.doc_id == 2
        for run in row.removed_runs
    ] == [(1, 3, 1, 2)]

    remaining_df = drop_repeated_lines(docs_df)
    assert remaining_df.columns == docs_df.columns
    assert collect_row_counts(remaining_df, "doc_id", "text") == unchanged + Counter(
        [(2, "two\nend\n}")]
    )


def test_empty_input(session):
    assert remove_repeated_lines(documents(session, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    actual = collect_row_counts(
        line_dedup(spark, sample_dir), "doc_id", "text", "n_removed_lines"
    )
    assert actual == deduplicate_brute_force(sample_texts, 1, 0)

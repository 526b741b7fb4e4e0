"""DuckDB SQL reference implementations of selected queries over ``documents``, used by the tests."""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER longest_first AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER longest_first = 1 AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS code_points,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
      FROM documents)
WINDOW longest_first AS (PARTITION BY normalised ORDER BY code_points DESC, doc_id NULLS LAST)
"""

TEXT_COUNTS_SQL = r"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM parsed)),
repeated_windows AS (
    SELECT doc_id, start FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered FROM repeated_windows, range(5) AS steps (step)
    GROUP BY doc_id)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parsed LEFT JOIN repeats USING (doc_id)
"""

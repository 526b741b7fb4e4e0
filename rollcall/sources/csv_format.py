r"""CSV parsing built on Spark's text source and string functions.

Lines end in LF or CRLF, and empty lines are not records. Fields are never trimmed. In the format shared by
all feeds, line 1 is the header and fields are comma-separated. Inside double quotes, commas are literal
and ``""`` is an escaped quote; in ``multiline`` feeds, quoted fields may also contain line breaks.

Spark's CSV source is unsuitable for a loader that must account for every record: it provides no line
numbers, supports only one null token, drops lines containing only spaces, and cannot split a multi-line file.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import sql_literal
from rollcall.operators.joins import lookup_join
from rollcall.sources.schemas import FEEDS, Feed
from rollcall.storage.scratch import materialize

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NULL", "null", "N/A", r"\N")

_LINES_PER_CHUNK = 2**16
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _count_occurrences_sql(text_sql: str, character: str) -> str:
    return f"(octet_length({text_sql}) - octet_length(replace({text_sql}, {sql_literal(character)})))"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect and the SQL expressions that parse a ``record`` column in that dialect.

    A quote that stays open for ``open_quote_lines`` lines is treated as unterminated. The quoted text is rejected in
    records of that many lines, so no text is lost and value sizes stay bounded regardless of file size.
    """

    separator: str = ","
    quote: str = '"'
    header_lines: int = 1
    null_tokens: Sequence[str] = NULL_TOKENS
    open_quote_lines: int = 10_000

    def __post_init__(self):
        special_chars = {self.separator, self.quote} - {"\n", "\r"}
        if len(special_chars) < 2 or not all(
            len(char) == 1 and char.isascii() for char in special_chars
        ):
            raise ValueError(
                "the separator and the quote must be two different ASCII characters, and no line ends"
            )
        if self.open_quote_lines < 2:
            raise ValueError("open_quote_lines must be at least 2")

    @property
    def is_record(self) -> str:
        return f"line_number > {self.header_lines:d} AND record <> ''"

    @property
    def is_cut_off(self) -> str:
        """SQL predicate for a record that was truncated because an open quote reached the line limit."""
        max_newlines = self.open_quote_lines - 1
        return f"octet_length(record) >= {max_newlines:d} AND {_count_occurrences_sql('record', '\n')} >= {max_newlines:d}"

    @property
    def fields(self) -> str:
        """SQL for the fields without enclosing quotes. Most records have no quotes and only need a plain split."""
        split_pattern = (
            self.separator if self.separator.isalnum() else f"\\{self.separator}"
        )
        return f"if({self._has_quote}, {self._matched_fields(1)}, split(record, {sql_literal(split_pattern)}))"

    @property
    def field_count(self) -> str:
        return f"if({self._has_quote}, size({self._matched_fields(1)}), {_count_occurrences_sql('record', self.separator)} + 1)"

    def position_after(self, num_fields: str) -> str:
        """Return SQL for the 1-based separator position after ``num_fields`` fields, or record length + 1 if absent."""
        return (
            f"length(array_join(slice({self._matched_fields(0)}, 1, {num_fields}), ''))"
        )

    def opens_or_closes_quote(self, line_sql: str) -> str:
        return f"{_count_occurrences_sql(line_sql, self.quote)} % 2 = 1"

    @property
    def _has_quote(self) -> str:
        return f"contains(record, {sql_literal(self.quote)})"

    def _matched_fields(self, group: int) -> str:
        """Return SQL extracting fields by regex. Group 0 keeps the separator; group 1 drops it and enclosing quotes."""
        separator, quote = (
            rf"\x{ord(char):02x}" for char in (self.separator, self.quote)
        )
        quoted_content = f"(?:[^{quote}]++|{quote}{quote})*+"
        opening_quote = f"(?:{quote}(?={quoted_content}{quote}{separator}))?"
        pattern = f"{opening_quote}((?<={quote}){quoted_content}|[^{separator}]*+){quote}?{separator}"
        return f"regexp_extract_all(record || {sql_literal(self.separator)}, r'{pattern}', {group})"


FEED_FORMAT = CsvFormat()
IS_RECORD = FEED_FORMAT.is_record


def strip_carriage_return_sql(line_sql: str) -> str:
    """Return SQL that strips the trailing CR left by splitting CRLF text on LF."""
    return rf"if(endswith({line_sql}, '\r'), left({line_sql}, length({line_sql}) - 1), {line_sql})"


def split_file_contents(
    files_df: DataFrame, multiline: bool, csv: CsvFormat = FEED_FORMAT
) -> DataFrame:
    """Split the whole-file text in each row's ``content`` into records without a shuffle.

    Returns the other columns plus line_number and record, including rows for the header and empty
    lines. A multi-line record gets the number of its first line.
    """
    other_columns = [name for name in files_df.columns if name != "content"]
    segments_df = files_df.selectExpr(
        *other_columns, "0 AS skipped", "1 AS step", r"split(content, '\n') AS lines"
    )
    if multiline:
        # Lines with an odd number of quotes alternately open and close multi-line records. Splitting before each
        # opening line and after each closing line yields alternating segments of ordinary lines and single records.
        is_toggle = (
            f"at >= {csv.header_lines:d} AND {csv.opens_or_closes_quote('line')}"
        )
        toggles = f"transform(lines, (line, at) -> if({is_toggle}, at, NULL))"
        end = "size(lines) - int(element_at(lines, -1) = '')"
        max_lines = csv.open_quote_lines
        boundaries = f"concat(array(0), transform(array_compact({toggles}), (at, nth) -> at + nth % 2), array({end}))"
        record = rf"array_join(slice(lines, at + 1, least({max_lines:d}, cuts[nth + 1] - at)), '\n')"
        segment = f"""named_struct(
            'skipped', cuts[nth],
            'step', if(nth % 2 = 0, 1, {max_lines:d}),
            'lines', if(nth % 2 = 0,
                        slice(lines, cuts[nth] + 1, cuts[nth + 1] - cuts[nth]),
                        transform(sequence(cuts[nth], cuts[nth + 1] - 1, {max_lines:d}), at -> {record})))"""
        segments_df = segments_df.selectExpr(
            *other_columns, "lines", f"{boundaries} AS cuts"
        ).selectExpr(
            *other_columns,
            f"inline_outer(transform(sequence(0, size(cuts) - 2), nth -> {segment}))",
        )
    return segments_df.selectExpr(
        *other_columns, "skipped", "step", "posexplode_outer(lines) AS (at, line)"
    ).selectExpr(
        *other_columns,
        "bigint(skipped + at * step + 1) AS line_number",
        f"{strip_carriage_return_sql('line')} AS record",
    )


def number_lines(
    lines_df: DataFrame, multiline: bool, csv: CsvFormat = FEED_FORMAT
) -> DataFrame:
    """Return the same result as ``split_file_contents`` for files of any size, read line by line.

    ``lines_df`` must come directly from a text scan and have stored_name, block_start and line. Each file is
    processed in fixed-size chunks of lines. Running totals over the preceding chunks determine each chunk's
    starting line number, whether it starts inside a quote, and where that quote was opened.

    Only those totals are materialized, so every use of the result rescans the files. The scan must therefore
    produce the same input splits each time, as stage scans and streaming micro-batches do.
    """
    chunk_keys = ["stored_name", "block_start", "chunk"]
    chunked_df = lines_df.withColumn(
        "position", F.monotonically_increasing_id()
    ).selectExpr(
        "*",
        f"position DIV {_LINES_PER_CHUNK} AS chunk",
        f"int({csv.opens_or_closes_quote('line') if multiline else 0}) AS toggle",
    )
    # A quote in the header does not start a quoted field, so subtract the quote toggles on header lines.
    first_toggles = f"slice(sort_array(collect_list(if(toggle = 1, position, NULL))), 1, {csv.header_lines:d})"
    header_toggles = f"size(filter(first_toggles, at -> at + position_to_line <= {csv.header_lines:d}))"
    file_window = "PARTITION BY stored_name ORDER BY block_start, chunk"
    offsets_df = materialize(
        chunked_df.groupBy(*chunk_keys)
        .agg(
            F.expr("min(position) AS first_position"),
            F.expr("count(*) AS lines"),
            F.expr("sum(toggle) AS toggles"),
            F.expr("max(if(toggle = 1, position, NULL)) AS last_toggle"),
            F.expr(
                f"{first_toggles if multiline else 'CAST(array() AS array<bigint>)'} AS first_toggles"
            ),
        )
        .withColumn(
            "position_to_line",
            F.expr(f"sum(lines) OVER ({file_window}) - lines - first_position + 1"),
        )
        .selectExpr(
            *chunk_keys,
            "position_to_line",
            f"sum(toggles - {header_toggles}) OVER ({file_window}) - toggles AS earlier_toggles",
            f"max(last_toggle + position_to_line) OVER ({file_window} {_PRECEDING_ROWS_FRAME}) AS earlier_toggle_line",
        )
    )
    line_number = "position + coalesce(position_to_line, raise_error(stored_name || ' changed while it was read'))"
    numbered_df = lookup_join(
        chunked_df, offsets_df, chunk_keys, "left", even=True
    ).withColumn("line_number", F.expr(line_number))
    if multiline:
        numbered_df = _join_quoted_lines(numbered_df, chunk_keys, csv)
    return numbered_df.selectExpr(
        "stored_name", "line_number", f"{strip_carriage_return_sql('line')} AS record"
    )


def _join_quoted_lines(
    numbered_df: DataFrame, chunk_keys: list[str], csv: CsvFormat
) -> DataFrame:
    chunk_window = f"PARTITION BY {', '.join(chunk_keys)} ORDER BY position"
    last_toggle_line = f"max(if(toggle = 1, line_number, NULL)) OVER ({chunk_window} {_PRECEDING_ROWS_FRAME})"
    first_line = f"line_number - if(is_open, (line_number - opened_at) % {csv.open_quote_lines:d}, 0)"
    tagged_df = numbered_df.selectExpr(
        "*",
        f"(earlier_toggles + sum(toggle) OVER ({chunk_window}) - toggle) % 2 = 1 AS is_open",
        f"coalesce({last_toggle_line}, earlier_toggle_line) AS opened_at",
    ).selectExpr(
        "stored_name",
        "line_number",
        "line",
        f"if(line_number > {csv.header_lines:d} AND (toggle = 1 OR is_open), {first_line}, NULL) AS quoted_record",
    )
    multiline_df = (
        tagged_df.filter("quoted_record IS NOT NULL")
        .groupBy("stored_name", "quoted_record")
        .agg(
            F.expr("min(line_number) AS line_number"),
            F.expr(r"listagg(line, '\n') WITHIN GROUP (ORDER BY line_number) AS line"),
        )
    )
    return tagged_df.filter("quoted_record IS NULL").unionByName(multiline_df)


def with_fields(
    records: DataFrame, positions: Mapping[str, int], csv: CsvFormat = FEED_FORMAT
) -> DataFrame:
    """Add the fields at the given 1-based positions as string columns.

    Enclosing quotes are stripped. Null tokens and missing fields become null.
    """
    null_literals = ", ".join(map(sql_literal, csv.null_tokens)) or "NULL"
    unescape_args = f"{sql_literal(csv.quote * 2)}, {sql_literal(csv.quote)}"

    def build_field_sql(position: int) -> str:
        field = f"get(_fields, {position - 1})"
        return (
            f"if({field} IN ({null_literals}), NULL, replace({field}, {unescape_args}))"
        )

    field_exprs = (
        f"{build_field_sql(position)} AS {name}" for name, position in positions.items()
    )
    return records.selectExpr("*", f"{csv.fields} AS _fields").selectExpr(
        "* EXCEPT (_fields)", *field_exprs
    )


def with_errors(
    records: DataFrame,
    require_id: bool = False,
    feeds: Sequence[Feed] = FEEDS,
    csv: CsvFormat = FEED_FORMAT,
) -> DataFrame:
    """Add expected_fields and found_fields, plus error_message and error_character for malformed records.

    If a record's field count does not match its ``feed``, the error is reported at the end of the last
    expected field. A record truncated inside a quote is reported at character 1. With ``require_id``,
    so is a record whose first field is null.
    """
    field_count_cases = " ".join(
        f"WHEN '{feed.name}' THEN {feed.width}" for feed in feeds
    )
    counted_df = records.selectExpr(
        "*",
        f"CASE feed {field_count_cases} END AS expected_fields",
        f"{csv.field_count} AS found_fields",
    )
    when_mismatch = "WHEN found_fields <> expected_fields THEN"
    error_position = csv.position_after("expected_fields")
    message = f"printf('%d fields instead of %d, at character %d', found_fields, expected_fields, {error_position})"
    message_cases = f"WHEN {csv.is_cut_off} THEN 'a quote stays open for {csv.open_quote_lines:d} lines' {when_mismatch} {message}"
    position_cases = f"WHEN {csv.is_cut_off} THEN 1 {when_mismatch} {error_position}"
    if require_id:
        counted_df = with_fields(counted_df, {"_id": 1}, csv)
        message_cases += " WHEN _id IS NULL THEN 'the record has no id'"
        position_cases += " WHEN _id IS NULL THEN 1"
    return counted_df.selectExpr(
        "*",
        f"if({csv.is_record}, CASE {message_cases} END, NULL) AS error_message",
        f"if({csv.is_record}, CASE {position_cases} END, NULL) AS error_character",
    ).drop("_id")

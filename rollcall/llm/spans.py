"""Helpers for text spans: arrays of (kind, start, end, base), with code point offsets and an exclusive end.

``base`` marks matches of a fixed pattern rather than a model or keyword. Spans are ordered by start and may overlap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.expressions import let

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def listed(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span, or each group of overlapping spans, with ``mask``.

    With starts and ends sorted separately, the gap between one end and the next start is not covered by any span.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans["end"]), 0),
        F.array_append(F.sort_array(spans["start"]), F.length(text)),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )

    def extract_unmasked(chars: Column) -> Column:
        valid_gaps = F.filter(gaps, lambda gap: gap["length"] >= 0)
        return F.transform(
            valid_gaps,
            lambda gap: F.array_join(
                F.slice(chars, gap["start"] + 1, gap["length"]), ""
            ),
        )

    return F.when(
        F.size(spans) > 0, F.array_join(let(F.split(text, ""), extract_unmasked), mask)
    ).otherwise(text)

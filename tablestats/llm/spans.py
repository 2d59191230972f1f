"""Column expressions for span arrays: structs with `kind`, `start` and `end` fields, sorted by start."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    lit,
    sha2,
    size,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tablestats.llm.expressions import count_where, let, prefix_scan

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a checksum of the `base` (fixed-rule) spans, then a formatted list of all spans."""
    base_spans = F.filter(spans, lambda span: span["base"])

    def count_kind(kind: str) -> Column:
        return (
            count_where(base_spans, lambda span: span["kind"] == kind)
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, base_kinds),
        sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `[KIND]`. Overlapping spans are merged under the first span's placeholder."""

    # Each UTF-8 substring scans from the start of the text. Fixed-width UTF-32 can be sliced directly by offset.
    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

    def rebuild_text(row_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def mask_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_utf32(utf32, prev_end, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(row_spans, mask_segment), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    def apply_masks(row_spans: Column) -> Column:
        ends = prefix_scan(transform(row_spans, lambda span: span["end"]), greatest)
        return let(
            encode(text, "UTF-32"),
            lambda utf32: let(
                ends, lambda max_ends: rebuild_text(row_spans, utf32, max_ends)
            ),
        )

    return let(
        spans,
        lambda row_spans: when(size(row_spans) > 0, apply_masks(row_spans)).otherwise(
            text
        ),
    )

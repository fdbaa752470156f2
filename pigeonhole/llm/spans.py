"""Merge byte spans and remove them from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    when,
    zip_with,
)

from pigeonhole.llm.documents import DOC_KEY, key_columns, unwrap_rows, wrap_rows

SPAN_COLUMNS = "doc_no bigint, text_key bigint, start int, end int"
_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"
# Maximum byte length of a UTF-8 character, and the value range of its continuation bytes.
_LONGEST_CHARACTER = 4
_CONTINUATION_BYTES = (b"\x80", b"\xbf")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one ``removed_spans`` array per document."""
    # Pack each span into a bigint, which is several times cheaper to collect than a struct.
    packed = shiftleft(col("start").cast("bigint"), 32) + col("end")
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(collect_set(packed).alias("spans"))
    starts = sort_array(transform("spans", lambda span: shiftright(span, 32)))
    ends = sort_array(transform("spans", lambda span: span % 2**32))
    # With starts and ends sorted separately, there is a gap wherever a start exceeds the previous end.
    boundaries = spans_by_doc.select(
        *DOC_KEY, starts.alias("starts"), ends.alias("ends")
    )
    merged_starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    return boundaries.select(
        *DOC_KEY,
        arrays_zip(merged_starts, merged_ends)
        .cast(_SPAN_ARRAY_TYPE)
        .alias("removed_spans"),
    )


def remove_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Remove merged spans from their documents, adding four columns to each row.

    ``removed_spans`` lists the UTF-8 byte ranges (end exclusive), and ``n_removed`` counts their bytes.
    ``kept_bytes`` holds exactly the remaining bytes. ``kept_text`` also drops characters split by a span
    boundary, so it is valid UTF-8; it is null if the input text is null.
    """
    joined = wrap_rows(docs, *key_columns()).join(merged_spans, DOC_KEY, "left")
    spans = coalesce("removed_spans", array().cast(_SPAN_ARRAY_TYPE))
    text_bytes = col("row.text").cast("string").cast("binary")
    return unwrap_rows(
        joined,
        removed_spans=spans,
        n_removed=aggregate(
            spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
        ),
        kept_bytes=coalesce(
            _text_outside_spans(text_bytes, spans, whole_characters=False).cast(
                "binary"
            ),
            lit(b""),
        ),
        kept_text=_text_outside_spans(text_bytes, spans, whole_characters=True),
    )


def _text_outside_spans(
    text_bytes: Column, spans: Column, whole_characters: bool
) -> Column:
    """Concatenate the bytes outside the spans into a string, which may not be valid UTF-8."""

    def concat_gaps(text: Column) -> Column:
        def align_offset(offset: Column, direction: int) -> Column:
            """Move the offset to the nearest character boundary in ``direction`` if ``whole_characters`` is set."""
            if not whole_characters:
                return offset
            candidates = [
                offset + direction * distance for distance in range(_LONGEST_CHARACTER)
            ]
            continuation_flags = [
                text.substr(pos + 1, lit(1)).between(*map(lit, _CONTINUATION_BYTES))
                for pos in candidates
            ]
            return coalesce(
                *(
                    when(~is_continuation, pos)
                    for pos, is_continuation in zip(candidates, continuation_flags)
                ),
                offset,
            )

        def extract_gap(start: Column, end: Column) -> Column:
            return text.substr(
                align_offset(start, 1) + 1,
                align_offset(end, -1) - align_offset(start, 1),
            ).cast("string")

        gap_starts = array_prepend(spans["end"], 0)
        gap_ends = array_append(spans["start"], length(text))
        return array_join(zip_with(gap_starts, gap_ends, extract_gap), "")

    # Bind the text to a lambda variable so it is copied out of the row once instead of once per gap.
    return when(text_bytes.isNotNull(), transform(array(text_bytes), concat_gaps)[0])

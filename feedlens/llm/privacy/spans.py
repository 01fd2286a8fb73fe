"""Find and replace text spans using only SQL expressions.

A span is a struct with a ``start`` and an exclusive ``end``, both zero-based code point offsets.
Pass texts and arrays as plain or bound columns.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.arrays import bind, count_below, prefix_scan

_PAGE_SIZE = 512


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping, non-empty regex matches as spans with a ``value``.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(lengths, add)
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def _extents(sorted_spans: Column) -> Column:
    """Return the ``starts`` of sorted spans and the running maximum of their ends (``reaches``)."""
    max_ends = prefix_scan(sorted_spans["end"], F.greatest)
    return F.struct(sorted_spans["start"].alias("starts"), max_ends.alias("reaches"))


def drop_overlapping(spans: Column, other_spans: Column) -> Column:
    """Drop spans that overlap any of ``other_spans``, which must be sorted by start."""

    def filter_disjoint(extents: Column) -> Column:
        def is_disjoint(span: Column) -> Column:
            max_end = F.get(
                extents["reaches"], count_below(extents["starts"], span["end"]) - 1
            )
            return F.coalesce(max_end, F.lit(0)) <= span["start"]

        return F.filter(spans, is_disjoint)

    return bind(_extents(other_spans), filter_disjoint)


def replace(text: Column, sorted_spans: Column) -> Column:
    """Replace each span in ``text`` with its ``replacement``. Spans must be sorted by start.

    Overlapping spans are merged and use the first span's replacement. Locating a code point scans
    from the start of the string, so unchanged segments are sliced from short pages of the text.
    """

    def rebuild(parts: Column) -> Column:
        pages, max_ends = parts["pages"], parts["reaches"]

        def slice_text(start: Column, end: Column) -> Column:
            page_slice = F.slice(
                pages,
                F.floor(start / _PAGE_SIZE) + 1,
                F.floor((end - start) / _PAGE_SIZE) + 2,
            )
            return F.substring(
                F.array_join(page_slice, ""), start % _PAGE_SIZE + 1, end - start
            )

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            segment = F.concat(
                slice_text(previous_end, span["start"]), span["replacement"]
            )
            return F.when(previous_end <= span["start"], segment)

        tail = F.substring(text, F.array_max(max_ends) + 1, F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    rebuilt = bind(_extents(sorted_spans).withField("pages", pages), rebuild)
    return F.when(F.size(sorted_spans) > 0, rebuilt).otherwise(text)

"""Column expressions for arrays of spans, each with a `start` and exclusive `end` in code points.

A document may contain a hundred thousand spans, so all of these avoid quadratic running time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK_SIZE = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; Spark would re-evaluate it inside a lambda."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of integer `values`: element `i` folds the first `i`, starting from 0.

    Appending copies the array, so results are accumulated in small blocks first.
    """

    def append_next(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan_blocks(items: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = aggregate(
                F.slice(items, start + 1, _SCAN_BLOCK_SIZE),
                F.slice(acc, -1, 1),
                append_next,
            )
            return concat(acc, F.slice(block, 2, _SCAN_BLOCK_SIZE))

        block_starts = sequence(lit(0), size(items), lit(_SCAN_BLOCK_SIZE))
        return aggregate(block_starts, array(lit(0)).cast("array<int>"), append_block)

    return bind(values, scan_blocks)


def merge_spans(
    spans: Column,
    opening: Sequence[str] = ("start",),
    closing: Sequence[str] = ("end",),
) -> Column:
    """Sort `spans` and merge those that overlap or are adjacent.

    The first fields of `opening` and `closing` are the bounds. The remaining fields come from the
    span that opens or closes the merged span. Starts and ends are sorted independently, so there
    is a gap wherever the n-th end is less than the next start.
    """

    def sort_bounds(items: Column, fields: Sequence[str]) -> Column:
        def extract_bound(span: Column) -> Column:
            return struct(*(span[field].alias(field) for field in fields))

        return sort_array(transform(items, extract_bound))

    def merge_bounds(bounds: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            end = get(bounds.ends, index)
            start = get(bounds.starts, index + 1)
            return coalesce(end[closing[0]] < start[opening[0]], lit(True))

        return zip_with(
            F.filter(bounds.starts, lambda _, index: has_gap_after(index - 1)),
            F.filter(bounds.ends, lambda _, index: has_gap_after(index)),
            lambda start, end: struct(
                *(start[field].alias(field) for field in opening),
                *(end[field].alias(field) for field in closing),
            ),
        )

    def build_bounds(items: Column) -> Column:
        starts = sort_bounds(items, opening)
        ends = sort_bounds(items, closing)
        return struct(starts.alias("starts"), ends.alias("ends"))

    return bind(bind(spans, build_bounds), merge_bounds)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span)`. `spans` must be sorted and disjoint."""

    def rewrite_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = inputs.wide.substr(4 * start + 1, 4 * (end - start))
            # The decoder strips one byte order mark, so prepend one to preserve any in the text.
            return decode(concat(lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32")

        def rewrite_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(inputs.spans, index - 1).end, lit(0))
            return concat(slice_text(previous_end, span.start), replacement(span))

        suffix = slice_text(element_at(inputs.spans, -1).end, length(text))
        return concat(array_join(transform(inputs.spans, rewrite_segment), ""), suffix)

    def apply_replacements(items: Column) -> Column:
        # UTF-32 allows constant-time indexing; UTF-8 would need a scan of the text for each slice.
        inputs = struct(encode(text, "UTF-32").alias("wide"), items.alias("spans"))
        return when(size(items) > 0, bind(inputs, rewrite_text)).otherwise(text)

    return bind(spans, apply_replacements)

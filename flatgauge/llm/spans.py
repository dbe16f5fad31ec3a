"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Stride doubling takes O(n log n), whereas appending would take O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return bind(values, scan)


def cumulative_max_end(sorted_spans: Column) -> Column:
    """Return the running maximum ``end`` of spans sorted by start. Ends are usually sorted too, needing no scan."""
    ends = sorted_spans["end"]
    return when(sort_array(ends) == ends, ends).otherwise(prefix_scan(ends, greatest))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in order. Null input gives an empty array."""

    def build_merged_spans(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda s, i: coalesce(s["start"] > get(max_ends, i - 1), lit(True)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(end < get(sorted_spans, i + 1)["start"], lit(True)),
        )
        return zip_with(first_spans, ends, lambda s, end: span(s["start"], end))

    def merge_sorted(sorted_spans: Column) -> Column:
        return bind(
            cumulative_max_end(sorted_spans),
            lambda max_ends: build_merged_spans(sorted_spans, max_ends),
        )

    return when(size(spans) > 0, bind(sort_array(spans), merge_sorted)).otherwise(
        array()
    )


def find_gaps(spans: Column, text_length: Column) -> Column:
    """Return the gaps before, between and after sorted, non-overlapping spans in a text. Gaps may be empty."""
    return zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(text_length)),
        span,
    )


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )

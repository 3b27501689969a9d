"""Column expressions over arrays: slices, prefix sums, winnowing and spans. All run in subquadratic time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_except,
    array_min,
    ceil,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

_POSITION_MASK = (1 << 31) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression for every element if it appears inside the function passed to `transform`.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the integers in [0, count), or an empty array if `count` is zero or negative."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def between(values: Column, start: Column, end: Column) -> Column:
    """Return the zero-based slice [start, end), clipped to the array bounds."""
    clipped_start = greatest(start, lit(0))
    return F.slice(values, clipped_start + 1, greatest(end - clipped_start, lit(0)))


def exclusive_prefix_sums(values: Column) -> Column:
    """Return the sum of the preceding elements at each position of an integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) values.
    """

    def scan(addends: Column, initial: Column) -> Column:
        sums = aggregate(
            addends,
            F.array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(sums, 1, size(addends))

    def split_into_blocks(array: Column) -> Column:
        block_size = ceil(sqrt(size(array))).cast("int")
        return transform(
            indices(block_size),
            lambda i: F.slice(array, i * block_size + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return flatten(zip_with(blocks, scan(block_totals, lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)


def winnow(hashes: Column, window: int) -> Column:
    """Return the distinct positions of the minimum hash in each sliding window, taking the leftmost on a tie.

    Selection depends only on a window's contents, so two arrays that share `window` consecutive hashes both select
    the same hash from that run (Schleimer, Wilkerson and Aiken, 2003).
    """

    def window_minima(values: Column) -> Column:
        starts = indices(size(values) - window + 1)
        return array_distinct(
            transform(
                starts, lambda start: array_min(F.slice(values, start + 1, window))
            )
        )

    packed = transform(
        hashes,
        lambda value, position: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position),
    )
    return transform(
        let(packed, window_minima),
        lambda value: value.bitwiseAND(_POSITION_MASK).cast("int"),
    )


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [start, end)."""
    return struct(start.alias("start"), end.alias("end"))


def empty_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int>>")


def covered_positions(spans: Column) -> Column:
    """Return the distinct positions covered by `spans`. Each span must be non-empty."""
    return array_distinct(
        flatten(transform(spans, lambda s: sequence(s["start"], s["end"] - 1)))
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and sort them by start. Intended for short spans."""

    def positions_to_spans(positions: Column) -> Column:
        next_positions = transform(positions, lambda position: position + 1)
        starts = array_except(positions, next_positions)
        ends = array_except(next_positions, positions)
        return zip_with(sort_array(starts), sort_array(ends), span)

    return let(covered_positions(spans), positions_to_spans)


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )

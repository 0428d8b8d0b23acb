"""Helpers for building native Spark array expressions that run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Inside a lambda, Spark would otherwise re-evaluate the expression at every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _scan(values: Column, initial: Column) -> Column:
    """Return `initial` followed by the running totals starting from it. Takes quadratic time."""
    return F.aggregate(
        values,
        F.array(initial),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )


def cumulative_sums(values: Column, block: int = 256) -> Column:
    """Return the inclusive prefix sums of an integer array.

    The sums are computed in blocks to avoid quadratic time on long arrays.
    """

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda a, b: a + b)
        )
        offsets = F.slice(_scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            offsets,
            lambda chunk, offset: F.slice(_scan(chunk, offset), 2, block),
        )

    def split_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(block))
        return F.transform(starts, lambda start: F.slice(array, start, block))

    return F.flatten(let(let(values, split_blocks), scan_blocks))


def bit_mask(value: Column) -> Column:
    """Return the single-bit 64-bit mask `1 << (value & 63)`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )

"""Numeric column expressions. Ratios use integer rounding to avoid floating-point error on ties."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    call_function,
    coalesce,
    expr,
    from_json,
    get,
    isnull,
    lit,
    try_divide,
    when,
    xxhash64,
)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer divisor, rounding towards negative infinity."""
    truncated = call_function("div", value, lit(divisor))
    return truncated - (value % divisor < 0).cast("long")


def nearest_quotient(value: Column, divisor: Column) -> Column:
    """Return `value / divisor` rounded half up to an integer; null unless the divisor is > 0."""
    return floor_div(value * 2 + divisor, when(divisor > 0, divisor * 2))


def percent(part: Column, whole: Column, decimals: int | None = None) -> Column:
    """Return `part` as a percentage of `whole`, optionally rounded half up; null if `whole` is 0."""
    if decimals is None:
        return try_divide(part * 100, whole)
    scale = 10**decimals
    return nearest_quotient(part * (100 * scale), whole) / scale


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(column: str) -> Column:
    """Sum a column, keeping its name and returning 0 for empty input."""
    return zero_if_null(F.sum(column)).alias(column)


def in_any_range(value: Column, ranges: Sequence[tuple]) -> Column:
    """Build a pushdown-compatible predicate that matches any of the inclusive ranges.

    The conditions form a balanced tree, since a long OR chain would overflow the optimiser's stack.
    """
    if len(ranges) <= 1:
        return value.between(*ranges[0]) if ranges else lit(False)
    middle = len(ranges) // 2
    return in_any_range(value, ranges[:middle]) | in_any_range(value, ranges[middle:])


def checksum(columns: Sequence[str]) -> Column:
    """Compute an order-independent checksum of the given columns. Rows must be distinct."""
    return bit_xor(row_hash(columns)).alias("checksum")


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the given columns for row comparison."""
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    return xxhash64(*columns, *map(isnull, columns))


def isin_with_pushdown(value: Column, allowed_values: Sequence) -> Column:
    """Build an IN predicate that supports data skipping on each individual value.

    For lists of more than ten values, Parquet pushdown would use only the minimum and maximum.
    """
    if len(allowed_values) <= 10:
        return value.isin(*allowed_values)
    middle = len(allowed_values) // 2
    return isin_with_pushdown(value, allowed_values[:middle]) | isin_with_pushdown(
        value, allowed_values[middle:]
    )


def count_bounds_at_most(value: Column, bounds: Sequence[int]) -> Column:
    """Count the bounds <= `value` using binary search. `bounds` must be sorted ascending."""
    # Spark constant-folds this into one literal; a list literal would add a plan node per bound.
    bounds_array = from_json(lit(json.dumps(bounds)), "array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(bounds_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def z_order(first_col: str, second_col: str, bits: int = 12) -> Column:
    """Compute a Z-order value from two columns' hashes, which avoids computing quantiles."""
    terms = (
        f"shiftleft(xxhash64({name}) & {1 << bit}, {bit + offset})"
        for offset, name in enumerate((first_col, second_col))
        for bit in range(bits)
    )
    return expr(" | ".join(terms))

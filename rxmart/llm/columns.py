"""Shared column expressions, and helpers for safely adding columns to a caller's DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text(name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def digest(value: Column) -> Column:
    """Return a 16-byte hash of a string or binary value, for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row for `body`. Spark would recompute it per use in a lambda."""
    return transform(array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name.

    The struct passes through a generator (`explode`), which blocks predicate pushdown, so an
    expensive expression is evaluated once no matter how many of its fields are used.
    """
    temp_name = unique_column_name(df, "result")
    df = df.select("*", explode(array(struct_col)).alias(temp_name))
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )

"""Data quality checks for relational constraints, which file-based tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    count_distinct,
    count_if,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

# Within a chain, each type can be cast losslessly to any later type.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
)


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, [isnotnull(name) for name in columns])


def build_row_checks(
    required: Sequence[str], domains: Mapping[str, Sequence[object]]
) -> list[tuple[str, str, Column]]:
    """Return a (rule, column name, violation count) tuple for each row-level check."""
    null_checks = [("required", name, count_if(isnull(name))) for name in required]
    return null_checks + [
        ("domain", name, count_if(~col(name).isin(*allowed)))
        for name, allowed in domains.items()
    ]


def count_violations(
    df: DataFrame,
    unique: Sequence[Sequence[str]] = (),
    required: Sequence[str] = (),
    domains: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Return one row per check with its `rule`, `column_names` and `violations`, in a single scan.

    `unique` counts duplicates beyond the first row per key, ignoring keys that contain a null.
    `required` counts nulls, and `domains` counts non-null values outside the allowed set.
    """
    checks = [
        ("unique", ",".join(key), count_if(_all_not_null(key)) - count_distinct(*key))
        for key in unique
    ]
    checks += build_row_checks(required, domains or {})
    if not checks:
        raise ValueError("give at least one key, required column or domain to check")
    results = [
        struct(
            lit(rule).alias("rule"),
            lit(names).alias("column_names"),
            count.alias("violations"),
        )
        for rule, names, count in checks
    ]
    return df.agg(array(*results).alias("findings")).select(inline("findings"))


def enforce_primary_key(
    df: DataFrame, keys: Sequence[str], table_name: str
) -> DataFrame:
    """The same rows, in a plan that fails on meeting a repeated or null key.

    Rows that are already distributed by their key, as an aggregate's are, are not shuffled again.
    """
    agg_exprs = [first(name).alias(name) for name in df.columns if name not in keys]
    return _aggregate_with_key_check(
        df, keys, agg_exprs, col("_copies") == 1, table_name
    )


def aggregate_by_primary_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Column], table_name: str
) -> DataFrame:
    """Aggregate `measures` by key, with a check that fails at execution on a null key."""
    # Referencing the count stops Spark from pushing the check below a filter that drops null keys.
    return _aggregate_with_key_check(
        df, keys, measures, col("_copies") >= 1, table_name
    )


def _aggregate_with_key_check(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    condition: Column,
    table_name: str,
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(F.count("*").alias("_copies"), *agg_exprs)
    is_valid = condition & _all_not_null(keys)
    assertion = assert_true(is_valid, f"table {table_name} has a repeated or null key")
    return aggregated.filter(isnull(assertion)).select(df.columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform to `schema` by adding missing columns as nulls, widening types and dropping extras.

    Raises ValueError for a potentially lossy type change.
    """
    source_types = dict(df.dtypes)
    columns = []
    for field in schema:
        old, new = source_types.get(field.name, "void"), field.dataType.simpleString()
        if old == new:
            columns.append(field.name)
        elif old == "void":
            columns.append(lit(None).cast(new).alias(field.name))
        elif any(
            old in chain and new in chain[chain.index(old) :]
            for chain in _TYPE_WIDENING_CHAINS
        ):
            columns.append(col(field.name).cast(new))
        else:
            raise ValueError(
                f"column {field.name} cannot change from {old} to {new} without loss"
            )
    return df.select(columns)

"""Type name lookups and constant rows shared across views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rxmart import tables
from rxmart.functions.numbers import total
from rxmart.mart import Mart


def with_type_name(df: DataFrame, mart: Mart) -> DataFrame:
    """Add `type_name`, dropping rows whose type code is not in the type dimension."""
    return df.join(mart.rows(tables.DIM_TYPE, "type_code", "type_name"), "type_code")


def sum_documents_by_type_name(df: DataFrame, mart: Mart, *keys: str) -> DataFrame:
    """Sum `documents` by `keys` and type name, merging type codes that share a name."""
    return with_type_name(df, mart).groupBy(*keys, "type_name").agg(total("documents"))


def create_constant_row(mart: Mart, **values: object) -> DataFrame:
    """Create a single row of literals, used as a placeholder so an aggregate is never empty."""
    literals = [lit(value).alias(name) for name, value in values.items()]
    return mart.spark.range(1, numPartitions=1).select(literals)

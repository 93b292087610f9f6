"""Profile tables before loading: completeness, value distributions and referential integrity.

Each table is reduced to counts per column and value, with partial aggregation before the shuffle.
Even a heavily skewed value therefore collapses to one row, and all statistics are exact.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    unix_date,
    unix_micros,
    when,
)

from rxmart.functions.dates import to_micros
from rxmart.functions.numbers import zero_if_null, total
from rxmart.operators.merge import create_literal_df, union_by_name

_COLUMN_KEYS = ["table_name", "column_name"]
_CELL_SCHEMA = "struct<place int, number long, value string, day date>"
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_TIME_AS_NUMBER = {
    "date": unix_date,
    "timestamp": unix_micros,
    "timestamp_ntz": to_micros,
}


@dataclass(frozen=True)
class ProfileSpec:
    """The tables and columns to profile.

    `references` maps a (table, column) foreign key to the table whose first column it references.
    Columns in `skipped` are never read. Values are returned only for columns in `shown`.
    """

    tables: Mapping[str, DataFrame]
    references: Mapping[tuple[str, str], str] = field(default_factory=dict)
    skipped: Collection[str] = ()
    shown: Collection[str] = ()

    def columns(self) -> DataFrame:
        """Return one row of statistics per table and column, including for empty tables.

        Includes `row_count`, `nulls`, `empties` and `distinct_values`; the mode's count `top_rows`
        and, for `shown` columns, the mode itself as `top_value` (the smallest on a tie);
        `first_day` and `last_day` for dates and timestamps; and `orphans` for foreign keys.
        """
        row_count = col("row_count")
        value = col("value")
        is_not_null = isnotnull("number") | isnotnull(value)

        def compute_stats(shown: bool) -> DataFrame:
            # A string aggregate forces sort-based aggregation, so skip it for hidden columns like ids.
            top_value = (
                F.min(when(is_not_null, struct(-row_count, value))).value
                if shown
                else lit(None)
            )
            return (
                union_by_name([self._listed(shown), self._counts(shown)])
                .groupBy(_COLUMN_KEYS)
                .agg(
                    total("row_count"),
                    zero_if_null(F.sum(when(~is_not_null, row_count))).alias("nulls"),
                    zero_if_null(F.sum(when(value == "", row_count))).alias("empties"),
                    count_if(is_not_null).alias("distinct_values"),
                    zero_if_null(F.max(when(is_not_null, row_count))).alias("top_rows"),
                    top_value.cast("string").alias("top_value"),
                    F.min("day").alias("first_day"),
                    F.max("day").alias("last_day"),
                )
            )

        return (
            compute_stats(True)
            .union(compute_stats(False))
            .join(self._orphans(), _COLUMN_KEYS, "left")
        )

    def values(self) -> DataFrame:
        """Return the `row_count` of each `value` in the `shown` columns, including null."""
        return self._counts(shown=True).select(*_COLUMN_KEYS, "value", "row_count")

    def _names(self, table_name: str, shown: bool) -> list[str]:
        profiled = [
            name for name in self.tables[table_name].columns if name not in self.skipped
        ]
        return [name for name in profiled if (name in self.shown) == shown]

    def _listed(self, shown: bool) -> DataFrame:
        pairs = [
            (table, name) for table in self.tables for name in self._names(table, shown)
        ]
        spark = next(iter(self.tables.values())).sparkSession
        return create_literal_df(spark, pairs, "table_name string, column_name string")

    def _counts(self, shown: bool) -> DataFrame:
        def count_values(table_name: str, table: DataFrame) -> DataFrame:
            names = self._names(table_name, shown)
            dtypes = dict(table.dtypes)
            cells = [
                struct(
                    lit(index), *_encode_value(table[f"`{name}`"], dtypes[name], shown)
                ).cast(_CELL_SCHEMA)
                for index, name in enumerate(names)
            ]
            exploded_cells = inline(array(*cells).cast(f"array<{_CELL_SCHEMA}>"))
            unpivoted = (table if names else table.limit(0)).select(exploded_cells)
            counts = unpivoted.groupBy(unpivoted.columns).agg(
                count("*").alias("row_count")
            )
            column_name = lit(names).cast("array<string>")[col("place")]
            return counts.withColumns(
                {"table_name": lit(table_name), "column_name": column_name}
            )

        return union_by_name(count_values(*item) for item in self.tables.items())

    def _orphans(self) -> DataFrame:
        results = [
            self._listed(True).limit(0).withColumn("orphans", lit(0).cast("long"))
        ]
        for (table_name, name), target in self.references.items():
            counts = (
                self.tables[table_name].groupBy(col(f"`{name}`").alias("id")).count()
            )
            target_ids = (
                self.tables[target]
                .select(self.tables[target][0].alias("id"))
                .distinct()
            )
            unmatched = counts.dropna().join(target_ids, "id", "left_anti")
            stats = unmatched.agg(
                lit(table_name), lit(name), zero_if_null(F.sum("count"))
            )
            results.append(stats.toDF(*_COLUMN_KEYS, "orphans"))
        return union_by_name(results)


def _encode_value(
    value: Column, dtype: str, shown: bool
) -> tuple[Column, Column, Column]:
    """Encode a value as (number, string, date), preferring numbers as they are cheaper to compare."""
    null = lit(None)
    if dtype in _INTEGER_TYPES:
        return value, value if shown else null, null
    if dtype in _TIME_AS_NUMBER:
        return _TIME_AS_NUMBER[dtype](value), value if shown else null, value
    if dtype == "binary":
        return null, concat(lit("0x"), F.hex(value)), null
    return null, to_json(value) if "<" in dtype else value, null

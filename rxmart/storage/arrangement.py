"""Write layouts: how rows are distributed across files and sorted within them. The layout enables
data skipping for scans and shuffle-free joins. It never changes a table's contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    lit,
    shiftleft,
    struct,
    trunc,
    unix_date,
)

from rxmart.functions.numbers import z_order
from rxmart.operators.lookups import SALT_COLUMN
from rxmart.operators.ranking import top_k_per_group
from rxmart.storage.files import COMPRESSION_OPTIONS

# A lookup reads at least one row group, so tables that serve lookups use small row groups.
LOOKUP_ROW_GROUP_ROWS = 16_384

# The top-N sizes to record cutoffs for, and the maximum number of levels to record them for.
TOP_N_SIZES = (32, 128, 1000)
_MAX_LEVELS = 1000

# Temporary sort column, dropped before writing.
_POSITION_COLUMN = "_place"


class WriteLayout:
    """Base layout defining the steps of a write. `part` holds the partition column, if any."""

    def distribute(self, df: DataFrame, part: Sequence[str]) -> DataFrame:
        # Rebalancing coalesces a small partition into one file and splits a large one into many.
        return df.hint("rebalance", *part)

    def order(self, keys: Sequence[str]) -> list[Column | str]:
        return list(keys)

    def options(self) -> dict[str, object]:
        return {}

    def save(
        self, df: DataFrame, path: str, part: Sequence[str], keys: Sequence[str]
    ) -> None:
        if sort_columns := [*part, *self.order(keys)]:
            df = df.sortWithinPartitions(sort_columns)
        writer = df.drop(_POSITION_COLUMN).write.options(
            **COMPRESSION_OPTIONS, **self.options()
        )
        writer.parquet(path, partitionBy=list(part))


@dataclass(frozen=True)
class SortedLayout(WriteLayout):
    """Sorts each file by the `by` columns, defaulting to the table's primary key."""

    by: tuple[str, ...] = ()

    def order(self, keys: Sequence[str]) -> list[Column | str]:
        return list(self.by or keys)


@dataclass(frozen=True)
class AggregatedLayout(SortedLayout):
    """Skips rebalancing for direct aggregation output, which is already evenly distributed."""

    def distribute(self, df: DataFrame, part: Sequence[str]) -> DataFrame:
        return df


@dataclass(frozen=True)
class IndexedLayout(WriteLayout):
    """Sorts by `key` across all files, so each key value falls in a single row group."""

    key: str

    def distribute(self, df: DataFrame, part: Sequence[str]) -> DataFrame:
        return df.repartitionByRange(*part, *self.order(()))

    def order(self, keys: Sequence[str]) -> list[Column | str]:
        return [self.key]

    def options(self) -> dict[str, object]:
        return {"parquet.block.row.count.limit": LOOKUP_ROW_GROUP_ROWS}


class TopNCutoff(NamedTuple):
    """The `score` and `key` of the last row in the top N of one `level`, where N is `rows`."""

    level: str | None
    rows: int
    score: int
    key: int | str

    @property
    def is_whole(self) -> bool:
        """Whether the cutoff is known to cover every row of the level."""
        return self.rows not in TOP_N_SIZES


@dataclass(frozen=True)
class RankedLayout(IndexedLayout):
    """Sorts by `score` descending and `key` ascending within each `level`.

    The write records several top-N cutoffs. A top-N query then becomes a filter, and Parquet
    statistics prune the later row groups, however many rows tie with the last one. Only the two
    row groups containing the end of that tie and the end of the level may still be read.
    """

    score: str
    level: str

    def order(self, keys: Sequence[str]) -> list[Column | str]:
        return [self.level, desc(self.score), self.key]

    def heads(self, written_df: DataFrame) -> list[TopNCutoff]:
        """Return the top-N cutoffs for each level, plus the overall cutoffs under level None."""
        levels = explode(array_distinct(array(self.level, lit(None)))).alias(self.level)
        scores_df = written_df.select(levels, self.score, self.key)
        top_df = top_k_per_group(
            scores_df, [self.level], self.order(())[1:], TOP_N_SIZES[-1]
        )
        rank_bucket = sum((col("position") > size).cast("int") for size in TOP_N_SIZES)
        last_row = F.max(struct("position", self.score, self.key)).alias("last")
        cutoffs_df = (
            top_df.groupBy(self.level, rank_bucket)
            .agg(last_row)
            .select(self.level, "last.*")
        )
        cutoff_rows = cutoffs_df.orderBy(self.level, "position").take(
            _MAX_LEVELS * len(TOP_N_SIZES)
        )
        return [TopNCutoff(*row) for row in cutoff_rows]

    def within(self, cutoff: TopNCutoff) -> Column:
        score = col(self.score)
        in_top_n = (score > cutoff.score) | (
            (score == cutoff.score) & (col(self.key) <= cutoff.key)
        )
        return (
            in_top_n
            if cutoff.level is None
            else in_top_n & (col(self.level) == cutoff.level)
        )


@dataclass(frozen=True)
class ZOrderLayout(WriteLayout):
    """Z-orders rows by two `keys` within each month of `day`.

    A plain sort would scatter the second key across every row group. With Z-ordering, a value of
    either key spans roughly sqrt(n) of n row groups at worst, and one or two if it occurs with few
    values of the other key. Lookups skip the remaining row groups by dictionary filtering, or by
    Bloom filter where a row group has too many distinct values for a dictionary.
    """

    day: str
    keys: tuple[str, str]

    def order(self, keys: Sequence[str]) -> list[Column | str]:
        return [_POSITION_COLUMN, self.day]

    def options(self) -> dict[str, object]:
        options = {"parquet.block.row.count.limit": LOOKUP_ROW_GROUP_ROWS}
        for key in self.keys:
            options[f"parquet.bloom.filter.enabled#{key}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{key}"] = LOOKUP_ROW_GROUP_ROWS
        return options

    def save(
        self, df: DataFrame, path: str, part: Sequence[str], keys: Sequence[str]
    ) -> None:
        month = unix_date(trunc(self.day, "month")).cast("long")
        sort_key = shiftleft(month, 32) + z_order(*self.keys)
        super().save(df.withColumn(_POSITION_COLUMN, sort_key), path, part, keys)


@dataclass(frozen=True)
class BucketedLayout(WriteLayout):
    """Buckets rows by `key` and the salt column, writing one file per bucket.

    Spark keeps bucketing metadata only in its catalog. The folder is registered as an external
    table just long enough to write it or plan a scan, so no catalog entry is left behind.
    """

    key: str
    buckets: int

    def distribute(self, df: DataFrame, part: Sequence[str]) -> DataFrame:
        return df.repartition(self.buckets, self.key, SALT_COLUMN)

    def save(
        self, df: DataFrame, path: str, part: Sequence[str], keys: Sequence[str]
    ) -> None:
        writer = df.write.bucketBy(self.buckets, self.key, SALT_COLUMN).sortBy(
            self.key, SALT_COLUMN
        )
        with _temp_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path)

    def read(self, spark: SparkSession, path: str, ddl: str) -> DataFrame:
        table_spec = f"({ddl}) USING parquet CLUSTERED BY ({self.key}, {SALT_COLUMN}) INTO {self.buckets}"
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} {table_spec} BUCKETS LOCATION :path",
                {"path": path},
            )
            return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"rxmart_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

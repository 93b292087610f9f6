"""Tables bucketed by join key, so that repeated joins avoid a shuffle.

Plain bucketing would send all rows of a hot key to one bucket and therefore one task. To avoid this
skew, the salts from `salted_join` are stored with the rows and hashed along with the key. Rows of a
hot key are spread over many buckets, each co-located with a replica of the row they reference.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxmart.operators.lookups import (
    SALT_COLUMN,
    copy_per_salt,
    deal_salts,
    estimate_size_bytes,
)
from rxmart.operators.merge import filter_new_rows

# A bucket of this size on disk builds a hash table of about 100 MB, so the join needs no sort.
# Without shuffle statistics, Spark would not choose a hash join on its own.
_MAX_HASHED_BYTES = 8 << 20


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing scheme: the key, the number of `buckets` and the number of `salts` per hot key."""

    key: str
    buckets: int
    salts: Mapping[object, int]

    def is_referred_to(self, df: DataFrame) -> bool:
        """Return whether the bucket key is the primary key of `df`, always its first column."""
        return df.columns[0] == self.key

    def salted(self, df: DataFrame) -> DataFrame:
        add_salts = copy_per_salt if self.is_referred_to(df) else deal_salts
        return add_salts(df, self.key, self.salts)


@dataclass(frozen=True)
class BucketedRows:
    """Salted rows that Spark knows are partitioned according to `placement`."""

    salted: DataFrame
    placement: BucketSpec

    def rows(self) -> DataFrame:
        """Return the table without the salt column or the replicas created by salting."""
        is_replicated = self.placement.is_referred_to(self.salted)
        return (
            self.salted.filter(col(SALT_COLUMN) == 0) if is_replicated else self.salted
        ).drop(SALT_COLUMN)

    def select(self, *columns: str) -> BucketedRows:
        return replace(self, salted=self.salted.select(*columns, SALT_COLUMN))

    def join(self, table: BucketedRows | DataFrame, how: str = "left") -> DataFrame:
        """Join to the referenced rows of `table` without shuffling this side.

        A table with the same bucket spec is not shuffled either. Any other is redistributed.
        """
        if isinstance(table, DataFrame):
            right_df = self.placement.salted(table)
        elif table.placement == self.placement:
            right_df = table.salted
        else:
            return self.join(table.rows(), how)
        if estimate_size_bytes(right_df) <= _MAX_HASHED_BYTES * self.placement.buckets:
            right_df = right_df.hint("shuffle_hash")
        join_keys = [self.placement.key, SALT_COLUMN]
        columns = [
            *self.salted.drop(SALT_COLUMN).columns,
            *right_df.drop(*join_keys).columns,
        ]
        return self.salted.join(right_df, join_keys, how).select(columns)

    def upsert(self, batch: DataFrame) -> BucketedRows:
        """Upsert a batch of complete rows by id and return the result.

        Only the batch is repartitioned. If it has too many ids to broadcast, Spark shuffles the
        stored rows as well, at which point the table should be rewritten.
        """
        spec = self.placement
        columns = self.salted.columns
        updates_df = spec.salted(batch).repartition(spec.buckets, spec.key, SALT_COLUMN)
        unchanged_df = filter_new_rows(batch, self.salted, columns[:1])
        # A union preserves its inputs' common partitioning, but loses it on a column that a join
        # has marked as non-nullable. Aliasing the column works around this.
        aliased = [col(name).alias(f"_{name}") for name in columns]
        merged_df = unchanged_df.select(aliased).union(updates_df.select(aliased))
        return replace(self, salted=merged_df.toDF(*columns))

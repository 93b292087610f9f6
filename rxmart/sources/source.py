"""Sources that expose the operational tables as DataFrames."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxmart.operators.buckets import BucketedRows
from rxmart.operators.lookups import (
    MAX_BROADCAST_KEYS,
    KeyFrequencies,
    fits_broadcast,
    upsert_rows,
    narrow_to_batch,
)
from rxmart.operators.quantiles import sample_every_nth
from rxmart.sources.ranges import IDS_PER_BATCH, MAX_RANGES, IdRange
from rxmart.sources.schemas import ID_COLUMNS, SCHEMAS


class Source(ABC):
    """Base class for reading the operational tables. Unused columns are pruned at the source."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a full table with its declared schema."""

    def code_list(self, kind: str) -> DataFrame:
        """Return the `lookups` entries of the given kind."""
        return self.table("lookups").filter(col("kind") == kind)

    def id_bounds(self, name: str) -> IdRange | None:
        """Return a table's minimum and maximum id, or None if it is empty."""
        low, high = (
            self.table(name)
            .agg(F.min(ID_COLUMNS[name]), F.max(ID_COLUMNS[name]))
            .first()
        )
        return None if low is None else IdRange(low, high)

    def id_range(
        self, name: str, ids: IdRange, batch_ids: int = IDS_PER_BATCH
    ) -> DataFrame:
        """Read the rows in an id range. Database sources fetch `batch_ids` ids per query."""
        return self.table(name).filter(col(ID_COLUMNS[name]).between(*ids))

    def id_count(self, name: str, ids: IdRange) -> int:
        return self._ids(name, ids).count()

    def range_starts(self, name: str, ids: IdRange, rows_per_range: int) -> list[int]:
        """Return the first id of each subrange of `rows_per_range` rows within `ids`.

        Subranges are enlarged as needed so that there are at most `MAX_RANGES`.
        """
        count = ids.low <= ids.high and self.id_count(name, ids)
        return (
            self._every_nth_id(name, ids, max(rows_per_range, -(-count // MAX_RANGES)))
            if count
            else []
        )

    def _every_nth_id(self, name: str, ids: IdRange, step: int) -> list[int]:
        return sample_every_nth(self._ids(name, ids), step)

    def _ids(self, name: str, ids: IdRange) -> DataFrame:
        column = col(ID_COLUMNS[name])
        return self.table(name).select(column).filter(column.between(*ids))

    def bucketed(self, name: str) -> BucketedRows | None:
        """Return a table bucketed by its join key, or None if it is not stored that way."""
        return None

    def known_hot_keys(self) -> dict[str, KeyFrequencies]:
        """Return precomputed hot keys by column, so skew detection can skip those columns."""
        return {}

    def upserting(self, **batches: DataFrame) -> Source:
        """Return a source with batches of full rows upserted by id into the named tables."""
        return _UpsertedSource(self, batches)

    def rows_replaced_by(self, name: str, batch: DataFrame) -> DataFrame:
        """Return the existing rows of a table whose ids appear in `batch`."""
        df, key = self.table(name), ID_COLUMNS[name]
        if not fits_broadcast(df):
            df = narrow_to_batch(df, batch, key)
        return df.join(batch, key, "left_semi")

    def replacing(self, **tables: DataFrame) -> Source:
        """Return a source with the named tables replaced by the given DataFrames."""
        return _OverlaySource(self, tables)

    def around(
        self, documents: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
    ) -> Source:
        """Return a source with `documents` as its only issued documents.

        If `visits` is too large to broadcast, it is pruned to the visits of those documents.
        For more than `max_keys` documents, it is pruned by id range instead of by exact id.
        """
        visits = self.table("visits")
        if not fits_broadcast(visits):
            visits = narrow_to_batch(visits, documents, "visit_id", max_keys)
        return self.replacing(issued_documents=documents, visits=visits)

    def of_documents(self, condition: Column) -> Source:
        """Return a source filtered to the matching documents and their prescription lines.

        `visits` is also pruned if it is too large to broadcast. Rows are filtered but never
        repartitioned, so bucketed tables still join without a shuffle.
        """
        source = self._keeping("issued_documents", lambda df: df.filter(condition))
        prune = partial(narrow_to_batch, batch=source.table("issued_documents"))
        source = source._keeping(
            "prescription_lines", partial(prune, key="document_id")
        )
        if fits_broadcast(self.table("visits")):
            return source
        return source._keeping("visits", partial(prune, key="visit_id"))

    def _keeping(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Source:
        if bucketed := self.bucketed(name):
            return _OverlaySource(
                self, {name: replace(bucketed, salted=filter_fn(bucketed.salted))}
            )
        return _OverlaySource(self, {name: filter_fn(self.table(name))})


class _OverlaySource(Source):
    def __init__(self, base: Source, tables: Mapping[str, DataFrame | BucketedRows]):
        super().__init__(base.spark)
        self._base, self._tables = base, tables

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            return self._base.table(name)
        override = self._tables[name]
        return override.rows() if isinstance(override, BucketedRows) else override

    def bucketed(self, name: str) -> BucketedRows | None:
        if name not in self._tables:
            return self._base.bucketed(name)
        override = self._tables[name]
        return override if isinstance(override, BucketedRows) else None


class _UpsertedSource(Source):
    def __init__(self, base: Source, batches: Mapping[str, DataFrame]):
        super().__init__(base.spark)
        self._base, self._batches = base, batches

    def table(self, name: str) -> DataFrame:
        df = self._base.table(name)
        batch = self._batches.get(name)
        if batch is None:
            return df
        return upsert_rows(df.select(batch.columns), batch, ID_COLUMNS[name])

    def bucketed(self, name: str) -> BucketedRows | None:
        bucketed = self._base.bucketed(name)
        return (
            bucketed.upsert(self._batches[name])
            if bucketed and name in self._batches
            else bucketed
        )

    def known_hot_keys(self) -> dict[str, KeyFrequencies]:
        return self._base.known_hot_keys()


class ParquetSource(Source):
    """A source backed by a folder with one `<table>.parquet` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

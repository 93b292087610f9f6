"""Write streaming micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxmart.operators.merge import add_counts
from rxmart.scope import Periods
from rxmart.sources.schemas import SCHEMAS
from rxmart.storage import Store, Table
from rxmart.storage.scratch import ScratchFolder
from rxmart.storage.store import TableVersion

_STREAM_VERSION_KEY = "streamed_version"


def read_feed(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` using the schema of the given source table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def build_stream_marker(version: TableVersion) -> dict[str, object]:
    """Build the metadata that marks the next table version as written by a stream."""
    return {_STREAM_VERSION_KEY: version.number + 1}


def is_published_by_stream(version: TableVersion) -> bool:
    """Return whether a stream published this version. Other writers leave the marker stale."""
    return version.marks.get(_STREAM_VERSION_KEY) == version.number


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with its stream id, batch id and scratch space for intermediate results.

    Spark replays a batch if the query stopped before committing it to the checkpoint. To keep
    writes idempotent, each table is published with the batch id and skips batches already applied.
    """

    rows: DataFrame
    stream_id: str
    number: int
    store: Store
    scratch: ScratchFolder

    def _marks(self, version: TableVersion) -> dict[str, object]:
        return {
            "stream_id": self.stream_id,
            "batch": self.number,
            **build_stream_marker(version),
        }

    def _is_in(self, version: TableVersion) -> bool:
        if version.marks.get("stream_id", self.stream_id) != self.stream_id:
            raise RuntimeError(f"{version.table.name} is fed from another checkpoint")
        return version.marks.get("batch", -1) >= self.number

    def rewrite(
        self,
        table: Table,
        changes: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` to the partitions affected by `changes` and overwrite them."""
        version = self.store.open(table)
        if not self._is_in(version):
            partitions = version.partitions_of(changes)
            version.stage(
                transform(version.read(partitions)), partitions, self._marks(version)
            ).publish()

    def replace_days(self, table: Table, periods: Periods, rows: DataFrame) -> None:
        """Replace all of the table's rows within `periods` with `rows`."""
        version = self.store.open(table)
        if not self._is_in(version):
            partitions = version.partitions_during(periods.spans)
            retained = version.read(partitions).filter(
                ~periods.condition(table.columns)
            )
            version.stage(
                retained.unionByName(rows), partitions, self._marks(version)
            ).publish()

    def append(self, table: Table, rows: DataFrame) -> None:
        version = self.store.open(table)
        if not self._is_in(version):
            version.stage_append(rows, self._marks(version)).publish()

    def add_counts(self, table: Table, deltas: DataFrame) -> None:
        self.rewrite(
            table, deltas, lambda stored: add_counts(stored, deltas, table.keys)
        )


def start_stream(
    feed: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    `every` is the trigger interval. If it is None, the query processes available data and stops.

    The checkpoint is kept in the store, so it is copied and restored along with the tables.
    `foreachBatch` runs regular batch jobs, so adaptive query execution can handle skewed joins,
    which it cannot do in a stateful streaming plan.
    """

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        stream_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with ScratchFolder(store.spark, name) as scratch:
            process_batch(MicroBatch(rows, stream_id, batch_id, store, scratch))

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        feed.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )

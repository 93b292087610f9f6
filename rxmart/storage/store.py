"""Versioned table storage with staged writes and atomic publishing.

Spark writes every change to a new folder. A numbered manifest then lists the folders that make up
the table, and readers use the latest manifest. A failed or interrupted write is never listed, so
it is never read. Published files are never modified or deleted.

    <root>/<table>/data/<write>/part=<label>/*.parquet
    <root>/<table>/versions/0000000007.json
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import chain
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxmart.operators.constraints import conform_to_schema
from rxmart.storage.arrangement import TopNCutoff
from rxmart.storage.figures import Metrics, Gate, combine_metrics
from rxmart.storage.files import HadoopFolder
from rxmart.storage.layout import ByCalendar, Table
from rxmart.storage.writing import PARTITION_COLUMN, write_files

# Maximum number of folders a partition can span before an append compacts it.
MAX_FOLDERS = 64

_UNPARTITIONED = ""


class MissingTableError(LookupError):
    """The table has never been published."""


class ConcurrentWriteError(RuntimeError):
    """Another run published the table after this one opened it."""


@dataclass(frozen=True)
class _WriteEntry:
    """Manifest entry for one Spark write: its folder, schema DDL (`layout`) and active partitions.

    `days` holds each partition's min and max day, for tables that track date ranges.
    """

    folder: str
    layout: str
    partitions: list[str]
    days: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedVersion:
    """The next version of a table: fully written, but not yet visible to readers."""

    versions: HadoopFolder
    number: int
    content: Mapping[str, object]

    def publish(self) -> None:
        try:
            self.versions.create_text(
                f"{self.number:010d}.json", json.dumps(self.content)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was published by another run"
            ) from error


class TableVersion:
    """A snapshot of a table at the time it was opened.

    `marks` are progress markers published together with the data, such as the last id copied or
    the last micro-batch processed. `figures` (metrics) and `heads` (top-N cutoffs) are recorded at
    write time.
    """

    def __init__(self, spark: SparkSession, path: str, table: Table, gate: Gate):
        self.spark, self._gate = spark, gate
        self._data = f"{path}/data"
        self._versions = HadoopFolder(spark, f"{path}/versions")
        latest_file = max(self._versions.names(), default="")
        self.number = (
            int(latest_file.removesuffix(".json"))
            if latest_file.endswith(".json")
            else 0
        )
        manifest = (
            json.loads(self._versions.read_text(latest_file)) if self.exists else {}
        )
        self.table = table.cut_at(manifest.get("cuts", ()))
        self.marks = manifest.get("marks", {})
        self.figures = table.rules and table.rules.recognised(manifest.get("figures"))
        self.heads = [TopNCutoff(*cutoff) for cutoff in manifest.get("heads", [])]
        self._writes = [_WriteEntry(**write) for write in manifest.get("writes", [])]

    @property
    def exists(self) -> bool:
        return self.number > 0

    def partitions(self, low=None, high=None) -> list[str]:
        """Return the existing partitions that overlap the given bounds on the partition column."""
        scheme = self.table.partitioning
        labels = sorted({label for write in self._writes for label in write.partitions})
        return [
            label for label in labels if not scheme or scheme.overlaps(label, low, high)
        ]

    def partitions_during(
        self, periods: Iterable[tuple[date | None, date | None]]
    ) -> list[str]:
        """Return the existing partitions that may overlap any period. Periods can be open-ended."""
        if isinstance(self.table.partitioning, ByCalendar):
            return sorted(
                {label for period in periods for label in self.partitions(*period)}
            )
        date_ranges = [
            (str(start or date.min), str(end or date.max)) for start, end in periods
        ]
        matching_labels = set()
        for write in self._writes:
            for label in write.partitions:
                min_day, max_day = write.days.get(label, (str(date.min), str(date.max)))
                if any(
                    min_day <= end and start <= max_day for start, end in date_ranges
                ):
                    matching_labels.add(label)
        return sorted(matching_labels)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the DataFrame's rows belong to."""
        existing_labels = self.partitions()
        if not self.table.partitioning or not existing_labels:
            return existing_labels
        label_column = self.table.partitioning.label().cast("string")
        labels_df = (
            df.filter(label_column.isin(existing_labels))
            .select(label_column)
            .distinct()
        )
        return sorted(label for (label,) in labels_df.collect())

    def folders(self) -> dict[str, list[str]]:
        """Map each partition to its folders. Files are immutable, so these identify its contents."""
        folders_by_partition = defaultdict(list)
        for write in self._writes:
            for label in write.partitions:
                folders_by_partition[label].append(write.folder)
        return dict(folders_by_partition)

    def paths(self, partitions: Iterable[str]) -> dict[str, list[str]]:
        """Return the paths of the given partitions, grouped by the schema they were written with."""
        requested_labels = set(partitions)
        paths_by_schema = defaultdict(list)
        for write in self._writes:
            for label in sorted(requested_labels.intersection(write.partitions)):
                paths_by_schema[write.layout].append(self._path(write.folder, label))
        return paths_by_schema

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        paths_by_schema = self.paths(
            self.partitions() if partitions is None else partitions
        )
        return self._read([*chain(*paths_by_schema.values())])

    def read_as_of(self, folders: Mapping[str, Sequence[str]]) -> DataFrame:
        """Read partitions from an earlier version's `folders`, provided they are still retained."""
        return self._read(
            [
                self._path(folder, label)
                for label in folders
                for folder in folders[label]
            ]
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return conform_to_schema(
                self.spark.range(0).select().filter(lit(False)), self.table.schema
            )
        return self.spark.read.schema(self.table.ddl).parquet(*paths)

    def stage(
        self,
        df: DataFrame | None,
        replacing: Iterable[str] | None = None,
        marks: Mapping[str, object] | None = None,
        check_key: bool = False,
        merging: Sequence[Column] | None = None,
    ) -> StagedVersion:
        """Stage a version that overwrites the `replacing` partitions with `df` and adds `marks`.

        By default the whole table is overwritten, including its progress markers. With
        `check_key`, a duplicate or null key in `df` fails the write. A calendar-partitioned table
        also accepts rows at a finer grain than its key, rolled up by the `merging` aggregates.
        """
        replaced_labels = set(self.partitions() if replacing is None else replacing)
        writes = [
            replace(write, partitions=sorted(set(write.partitions) - replaced_labels))
            for write in self._writes
        ]
        writes = [write for write in writes if write.partitions]
        metrics = self._figures_without(replaced_labels)
        cutoffs = []
        if df is not None:
            folder = f"{self.number + 1:010d}-{uuid4().hex}"
            result = write_files(df, self.table, self._path(folder), check_key, merging)
            metrics = combine_metrics(metrics, result.figures)
            cutoffs = [] if writes else result.heads
            labels = (
                self._labels_in(folder) if self.table.partitioning else [_UNPARTITIONED]
            )
            writes.append(_WriteEntry(folder, self.table.ddl, labels, result.days))
        self._gate.check(self.table.name, self.figures, metrics)
        manifest = {
            "layout": self.table.ddl,
            "cuts": self.table.cuts,
            "writes": [asdict(write) for write in writes if write.partitions],
            "figures": metrics,
            "heads": cutoffs,
            "marks": {**({} if replacing is None else self.marks), **(marks or {})},
        }
        return StagedVersion(self._versions, self.number + 1, manifest)

    def stage_append(
        self, df: DataFrame, marks: Mapping[str, object] | None = None
    ) -> StagedVersion:
        """Stage an append, also compacting any partitions fragmented by earlier appends."""
        fragmented = [
            label
            for label, folders in self.folders().items()
            if len(folders) >= MAX_FOLDERS
        ]
        combined_df = self.read(fragmented).unionByName(
            conform_to_schema(df, self.table.schema)
        )
        return self.stage(combined_df, fragmented, marks)

    def recut(self, boundaries: Sequence[int]) -> TableVersion:
        """Set new id range boundaries for staging. Retained rows must keep their partition labels."""
        self.table = self.table.cut_at(boundaries)
        return self

    def _figures_without(self, replaced_labels: set[str]) -> Metrics | None:
        rules = self.table.rules
        existing_labels = set(self.partitions())
        if not rules or existing_labels <= replaced_labels:
            return rules and rules.of_no_rows()
        if not self.figures or not existing_labels & replaced_labels:
            return self.figures
        return combine_metrics(
            self.figures, rules.measure(self.read(replaced_labels)), -1
        )

    def _labels_in(self, folder: str) -> list[str]:
        names = HadoopFolder(self.spark, self._path(folder)).names()
        return [
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _path(self, folder: str, label: str = _UNPARTITIONED) -> str:
        return f"{self._data}/{folder}" + (
            "" if label == _UNPARTITIONED else f"/{PARTITION_COLUMN}={label}"
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by failed writes and replaced partitions, for retention cleanup.

        Writes that could still be published are excluded.
        """
        labels_by_folder = {
            write.folder: set(write.partitions) for write in self._writes
        }
        orphaned_paths = [
            self._path(folder)
            for folder in HadoopFolder(self.spark, self._data).names()
            if folder not in labels_by_folder
            and int(folder.partition("-")[0]) <= self.number
        ]
        for folder, labels in labels_by_folder.items():
            orphaned_paths += [
                self._path(folder, label)
                for label in set(self._labels_in(folder)) - labels
            ]
        return sorted(orphaned_paths)


class Store:
    """A folder of published tables. Each allows one writer at a time; `gate` validates writes."""

    def __init__(self, spark: SparkSession, root: str, gate: Gate = Gate()):
        self.spark, self.gate = spark, gate
        self.root = str(root).rstrip("/")

    def open(self, table: Table) -> TableVersion:
        return TableVersion(self.spark, f"{self.root}/{table.name}", table, self.gate)

    def published(self, table: Table) -> TableVersion:
        """Open a table, raising `MissingTableError` if it has never been published."""
        version = self.open(table)
        if not version.exists:
            raise MissingTableError(
                f"{table.name} has not been published in {self.root}"
            )
        return version

    def read(self, table: Table, low=None, high=None) -> DataFrame:
        """Read the published table, pruning partitions outside the partition column bounds."""
        version = self.published(table)
        return version.read(version.partitions(low, high))

    def create(self, table: Table) -> None:
        """Publish an empty table if it does not already exist."""
        version = self.open(table)
        if not version.exists:
            version.stage(None).publish()

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table. If computing `df` fails, the existing data is preserved."""
        self.open(table).stage(df).publish()

"""Track the latest version of each document for comparison with incoming changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
)

from rxmart.jobs.id_ranges import plan_range_boundaries
from rxmart.operators.lookups import narrow_to_batch
from rxmart.operators.merge import union_by_name, upsert
from rxmart.operators.ranking import max_row_per_group
from rxmart.plans import LiveMart
from rxmart.plans.documents import DOCUMENTS, documents
from rxmart.scope import FULL_SCOPE, Periods
from rxmart.sources import Source
from rxmart.sources.changes import get_latest_changes
from rxmart.storage import Store, Table
from rxmart.storage.arrangement import SortedLayout
from rxmart.storage.keyed import upsert_into
from rxmart.streaming.runner import MicroBatch
from rxmart.tables import BY_DOCUMENT_ID

_KEY = ("document_id",)
# Ids roughly increase with the date, so this sort order allows row group skipping on either column.
_BY_DAY = SortedLayout(("day", "document_id"))


class DocumentVersions:
    """The latest version of each document, limited to the `fields` that a stream aggregates by.

    Documents of any age can change, so a single table would be mostly rewritten by every batch.
    Instead, the exported snapshot is left unchanged and revised documents are upserted into a
    much smaller second table (merge-on-read).
    """

    def __init__(self, name: str, fields: str):
        ddl = f"document_id bigint, change_id bigint, {fields}"
        self.exported = Table(
            f"{name}_exported", ddl, _KEY, BY_DOCUMENT_ID, _BY_DAY, None
        )
        self.revised = Table(f"{name}_revised", ddl, _KEY, BY_DOCUMENT_ID, rules=None)

    def start_from(self, source: Source, store: Store) -> DataFrame:
        """Snapshot the source documents into the exported table and return the latest versions."""
        columns = [name for name in self.exported.columns if name != "change_id"]
        # Both tables share id range boundaries, so a partition label means the same range in each.
        if not (revised := store.open(self.revised)).exists:
            revised.recut(plan_range_boundaries(source, self.revised)).stage(
                None
            ).publish()
        exported = store.open(self.exported).recut(revised.table.cuts)
        exported.stage(LiveMart(source).rows(DOCUMENTS, *columns)).publish()
        return self.latest(store)

    def latest(self, store: Store) -> DataFrame:
        return upsert(store.read(self.exported), store.read(self.revised), _KEY)

    def latest_during(self, store: Store, periods: Periods) -> DataFrame:
        """Return the latest versions dated within `periods`, reading only overlapping partitions."""
        exported = store.published(self.exported)
        revised = store.published(self.revised)
        partitions = exported.partitions_during(periods.spans)
        # A revision supersedes its exported version even if its date has changed.
        revisions = revised.read(
            [*partitions, *revised.partitions_during(periods.spans)]
        )
        return periods.apply(upsert(exported.read(partitions), revisions, _KEY))

    def moves(self, source: Source, batch: MicroBatch) -> DataFrame:
        """Return the batch's changelog: new versions with `sign` 1 and replaced versions with -1.

        Duplicate deliveries and versions older than the stored one are dropped.
        """
        changes = batch.scratch.save(get_latest_changes(batch.rows))
        columns = self.revised.columns
        incoming = documents(
            LiveMart(source.around(changes)), columns, FULL_SCOPE
        ).select(columns)
        versions = map(batch.store.published, (self.exported, self.revised))
        stored = union_by_name(
            version.read(version.partitions_of(changes)) for version in versions
        )
        current = max_row_per_group(
            narrow_to_batch(stored, changes, *_KEY), _KEY, ["change_id"]
        )

        def pack_as_struct(rows: DataFrame, sign: int, name: str) -> DataFrame:
            return rows.select(*_KEY, struct("*", lit(sign).alias("sign")).alias(name))

        is_stale = coalesce(col("new.change_id") <= col("old.change_id"), lit(False))
        return batch.scratch.save(
            pack_as_struct(incoming, 1, "new")
            .join(pack_as_struct(current, -1, "old"), list(_KEY), "left")
            .filter(~is_stale)
            .select(inline(array_compact(array("old", "new"))))
        )

    def record(self, batch: MicroBatch, changelog: DataFrame) -> None:
        """Upsert the new versions. Call this last so a replayed batch gets the same changelog."""
        new_versions = changelog.filter(col("sign") == 1).drop("sign")
        batch.rewrite(
            self.revised,
            new_versions,
            lambda stored: upsert(stored, new_versions, _KEY),
        )

    def compact(self, store: Store) -> None:
        """Merge the revisions into the exported table. Run only while the stream is stopped."""
        revised = store.open(self.revised)
        upsert_into(store, self.exported, revised.read())
        revised.stage(None, revised.partitions()).publish()

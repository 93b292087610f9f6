"""Prepare a store: create its tables, seed the curated lookups, and migrate older schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from rxmart import tables
from rxmart.operators.constraints import conform_to_schema
from rxmart.operators.merge import union_by_name
from rxmart.plans.medications import build_lookup_batch
from rxmart.sources import Source
from rxmart.storage import Store, Table
from rxmart.storage.keyed import append_new_keys

# The kinds of `lookups` entries that feed each lookup table, oldest batch first.
CURATED_BATCHES = {
    tables.SYNONYMS: ("synonym", "new_synonym"),
    tables.CATEGORIES: ("category", "new_category"),
}


def create_tables(
    store: Store, target_tables: Iterable[Table] = tables.ALL_TABLES
) -> None:
    """Create any missing tables as empty tables, so that views work before the first load."""
    for table in target_tables:
        store.create(table)


def seed_lookup(store: Store, table: Table, batches: Sequence[DataFrame]) -> None:
    """Insert batches of `code` and `label` pairs, keeping the first label for each code."""
    entries = union_by_name(
        build_lookup_batch(batch, batch_no)
        for batch_no, batch in enumerate(batches, start=1)
    )
    append_new_keys(store, table, entries, first_by=["batch_no", "label"])


def set_up(source: Source, store: Store) -> None:
    """Create the missing tables and apply every curated batch. This is idempotent."""
    create_tables(store)
    for table, kinds in CURATED_BATCHES.items():
        seed_lookup(store, table, [source.code_list(kind) for kind in kinds])


def migrate(store: Store, table: Table) -> None:
    """Rewrite partitions that contain files with an older schema to match the declared schema.

    New columns are filled with nulls, narrower types are widened and obsolete columns are dropped.
    The new files are published atomically; until then, or after a failure, readers see the old ones.
    """
    version = store.open(table)
    outdated_partitions = [
        label
        for label in version.partitions()
        if set(version.paths([label])) != {table.ddl}
    ]
    if outdated_partitions:
        migrated_df = union_by_name(
            conform_to_schema(
                store.spark.read.schema(schema_ddl).parquet(*paths), table.schema
            )
            for schema_ddl, paths in version.paths(outdated_partitions).items()
        )
        version.stage(migrated_df, outdated_partitions).publish()

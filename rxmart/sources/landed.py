"""A landed copy of the operational tables, bucketed so the two largest joins need no shuffle.

Documents and visits are co-bucketed by `visit_id`, and prescription lines are bucketed by
`document_id`. The copy links documents to patients, so store it separately from the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rxmart.operators.buckets import BucketedRows, BucketSpec
from rxmart.operators.constraints import conform_to_schema
from rxmart.operators.lookups import SALT_COLUMN, KeyFrequencies
from rxmart.sources.schemas import DOCUMENT_FIELDS, SCHEMAS, SOURCE_RULES
from rxmart.sources.source import Source
from rxmart.storage import Store, Table
from rxmart.storage.arrangement import BucketedLayout
from rxmart.storage.figures import QualityRules

BUCKET_KEYS = {
    "issued_documents": "visit_id",
    "visits": "visit_id",
    "prescription_lines": "document_id",
}

# Metadata keys in a landed table's `marks`. Mappings are stored as lists of pairs because JSON
# would convert their keys to strings.
BUCKETS = "buckets"
SALTS = "salts"
HOT_LINKS = "hot_links"


def get_source_rules(name: str) -> QualityRules:
    """Return the row-level data quality rules for a source table."""
    rules = SOURCE_RULES.get(name, {})
    return QualityRules(rules.get("required", ()), rules.get("domains", {}))


def landed_table(name: str, placement: BucketSpec | None = None) -> Table:
    """Define a source table's landed copy. Clinical report text is omitted, so it is never read.

    A hot visit is replicated once per salt, and each replica counts in the table's statistics.
    """
    ddl = DOCUMENT_FIELDS if name == "issued_documents" else SCHEMAS[name]
    if placement is None:
        return Table(name, ddl, rules=get_source_rules(name))
    layout = BucketedLayout(placement.key, placement.buckets)
    return Table(
        name,
        f"{ddl}, {SALT_COLUMN} int",
        arrangement=layout,
        rules=get_source_rules(name),
    )


class LandedSource(Source):
    """A source backed by tables written by `rxmart.jobs.landing`, usable by any job or view."""

    def __init__(self, store: Store):
        super().__init__(store.spark)
        self.store = store

    def table(self, name: str) -> DataFrame:
        bucketed = self.bucketed(name)
        df = bucketed.rows() if bucketed else self.store.read(landed_table(name))
        return conform_to_schema(df, StructType.fromDDL(SCHEMAS[name]))

    def bucketed(self, name: str) -> BucketedRows | None:
        if name not in BUCKET_KEYS:
            return None
        version = self.store.published(landed_table(name))
        bucket_spec = BucketSpec(
            BUCKET_KEYS[name], version.marks[BUCKETS], dict(version.marks[SALTS])
        )
        ((schema, (path,)),) = version.paths(version.partitions()).items()
        layout = BucketedLayout(bucket_spec.key, bucket_spec.buckets)
        return BucketedRows(layout.read(self.spark, path, schema), bucket_spec)

    def known_hot_keys(self) -> dict[str, KeyFrequencies]:
        metadata = self.store.open(landed_table("visits")).marks
        return {"link_id": dict(metadata[HOT_LINKS])} if HOT_LINKS in metadata else {}

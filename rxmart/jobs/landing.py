"""Write bucketed copies of the operational tables once for all downstream jobs and queries."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from rxmart.operators.buckets import BucketSpec
from rxmart.operators.lookups import hot_keys, propagate_hot_keys, allocate_salts
from rxmart.sources import Source
from rxmart.sources.landed import BUCKET_KEYS, BUCKETS, HOT_LINKS, SALTS, landed_table
from rxmart.sources.schemas import CORRECTION_FEEDS, SCHEMAS
from rxmart.storage import Store
from rxmart.storage.store import StagedVersion
from rxmart.storage.together import publish_in_order

OPERATIONAL_TABLES = tuple(name for name in SCHEMAS if name not in CORRECTION_FEEDS)

# Maps each bucket key to the table in which it can be skewed.
_REFERENCING_TABLES = {
    "visit_id": "issued_documents",
    "document_id": "prescription_lines",
}


def land(
    source: Source,
    store: Store,
    table_names: Collection[str] = OPERATIONAL_TABLES,
    buckets: int | None = None,
) -> None:
    """Overwrite the landed copies of the given source tables, for a `LandedSource` to read.

    Each bucket maps to one file and one task; the default is one bucket per shuffle partition.
    Hot keys are detected here and saved in the table metadata, so downstream jobs can reuse them.
    If a run is interrupted between tables, they stay readable but joining them requires a shuffle.
    """
    buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_keys = {BUCKET_KEYS[name] for name in table_names if name in BUCKET_KEYS}
    skewed_values = {
        key: hot_keys(source.table(_REFERENCING_TABLES[key]), key, buckets)
        for key in bucket_keys
    }

    def stage_table(name: str) -> StagedVersion:
        df = source.table(name)
        key = BUCKET_KEYS.get(name)
        if key is None:
            return store.open(landed_table(name)).stage(df)
        bucket_spec = BucketSpec(
            key, buckets, allocate_salts(skewed_values[key], buckets)
        )
        metadata = {BUCKETS: buckets, SALTS: list(bucket_spec.salts.items())}
        if name == "visits":
            metadata[HOT_LINKS] = list(
                propagate_hot_keys(df, skewed_values[key], "link_id").items()
            )
        return store.open(landed_table(name, bucket_spec)).stage(
            bucket_spec.salted(df), marks=metadata
        )

    publish_in_order(store.spark, [partial(stage_table, name) for name in table_names])

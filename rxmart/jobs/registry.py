"""Load the drug registry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from rxmart.sources.registry import clean_registry, read_registry_files
from rxmart.storage import Store
from rxmart.tables import DRUG_REGISTRY

log = logging.getLogger(__name__)


def load_registry(raw_df: DataFrame, store: Store) -> int:
    """Overwrite the registry table with cleaned, timestamped records and return the row count.

    The export has no reliable key, so records are not deduplicated.
    """
    store.replace(
        DRUG_REGISTRY,
        clean_registry(raw_df).withColumn("loaded_at", current_timestamp()),
    )
    row_count = store.read(DRUG_REGISTRY).count()
    log.info("the drug registry holds %d records", row_count)
    return row_count


def load_registry_files(path: str, store: Store) -> int:
    """Load the registry from its Latin-1 CSV export. `path` can be a file, directory or glob."""
    return load_registry(read_registry_files(store.spark, path), store)

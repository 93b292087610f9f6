"""Serve a dashboard page by planning and running its result sets concurrently.

Each result set takes only a few short stages, so running them sequentially underuses the cluster
and adds up their latencies. Run concurrently, a page takes about as long as its slowest result set.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from rxmart.mart import Mart, PublishedMart
from rxmart.pools import TimedResult, run_concurrently
from rxmart.storage import Store, Table
from rxmart.storage.scratch import keeping_results
from rxmart.storage.store import TableVersion
from rxmart.views.bundles import Bundle, row_to_json

_DISPLAY_ORDER = ("position", "band_no", "month")


class _PinnedStore(Store):
    """Pins each table to one version so that a page gets consistent reads during a refresh."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root)
        self._opened: dict[Table, TableVersion] = {}

    def open(self, table: Table) -> TableVersion:
        return self._opened.get(table) or self._opened.setdefault(
            table, super().open(table)
        )


def as_records(result: DataFrame) -> list[dict]:
    """Collect a small, panel-sized result set as JSON records in display order."""
    records = [
        json.loads(row_json) for (row_json,) in result.select(row_to_json()).collect()
    ]
    return sorted(
        records, key=lambda record: [record.get(name, 0) for name in _DISPLAY_ORDER]
    )


def serve(
    store: Store,
    build_page: Callable[[Mart], Bundle],
    action: Callable[[DataFrame], Any] = as_records,
    timeout: float | None = None,
) -> dict[str, TimedResult]:
    """Run `action` on each result set of a page and return its output and elapsed seconds.

    `action` must collect or write the rows. Nothing is cached between calls, so every page
    reflects the currently published data.
    """
    results = build_page(PublishedMart(_PinnedStore(store)))

    def run_query(name: str) -> Any:
        return action(results[name])

    with keeping_results():
        return run_concurrently(
            store.spark, {name: partial(run_query, name) for name in results}, timeout
        )

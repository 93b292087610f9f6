"""Fault injection helpers for simulating failures at critical points."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import DataFrame

from rxmart.storage import Store, Table


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing `except Exception` handlers."""


class FailingStore(Store):
    """Raises before or after publishing `table`, once `allowed` publishes have succeeded."""

    def __init__(
        self, store: Store, table: Table, error=OSError, allowed=0, after_publish=False
    ):
        super().__init__(store.spark, store.root)
        self._table, self._error = table, error
        self._allowed = allowed
        self._after_publish = after_publish

    def open(self, table: Table):
        version = super().open(table)
        if table == self._table:
            original_stage = version.stage
            version.stage = lambda *args, **kwargs: self._doomed(
                original_stage(*args, **kwargs)
            )
        return version

    def _doomed(self, staged_version):
        if self._allowed:
            self._allowed -= 1
            return staged_version

        def publish():
            if self._after_publish:
                staged_version.publish()
            raise self._error("injected failure")

        return SimpleNamespace(publish=publish)


@contextmanager
def unreadable(*stored: DataFrame) -> Iterator[list[Path]]:
    """Temporarily corrupt the input files of the given DataFrames so that reading them fails."""
    files = [
        Path(path.removeprefix("file:")) for df in stored for path in df.inputFiles()
    ]
    original_contents = [file.read_bytes() for file in files]
    for file in files:
        file.write_text("not Parquet")
    try:
        yield files
    finally:
        for file, content in zip(files, original_contents):
            file.write_bytes(content)

"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rxmart.storage.files import COMPRESSION_OPTIONS, OwnedFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("owner", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session that runs on a single machine may go without one.
    """
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root().name


@cache
def _get_local_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="rxmart-", ignore_cleanup_errors=True)


class ScratchFolder:
    """A temporary folder under the shared root, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = OwnedFolder(spark, get_shared_root(spark), f"rxmart-{prefix}")
        self.path = self._folder.path

    @classmethod
    def lasting(cls, spark: SparkSession, prefix: str) -> ScratchFolder:
        """Create a folder kept until `keeping_results` exits, or otherwise until application exit."""
        scratch = cls(spark, prefix)
        if stack := _cleanup_stack.get():
            return stack.enter_context(scratch)
        scratch._folder.remove_at_exit()
        return scratch

    def save(self, df: DataFrame, folders_by: str | None = None) -> DataFrame:
        """Materialize the DataFrame, truncating its lineage and giving Spark its actual size.

        The output is partitioned by `folders_by`, if given, so filters on it prune partitions.
        """
        path = f"{self.path}/{uuid4().hex}"
        df.write.options(**COMPRESSION_OPTIONS).parquet(path, partitionBy=folders_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *error) -> None:
        self._folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Save a DataFrame to scratch storage that outlives the caller, for use in lazy results."""
    return ScratchFolder.lasting(df.sparkSession, prefix).save(df)


@contextmanager
def keeping_results() -> Iterator[None]:
    """Track the scratch folders of results materialized in this context and delete them on exit.

    A long-running application should wrap each job in this context, and write or collect the
    results it needs before exiting.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield

"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# The data is mostly ids and codes, which Snappy compresses poorly. Zstandard level 1 is fast.
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


class HadoopFolder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._location = self._path_class(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _child(self, name: str):
        return self._path_class(self._location, name)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._files.exists(self._location) and self._files.listStatus(
            self._location
        )
        if not entries:
            return []
        # Fetch the paths as one string, "{a,b}", because a JVM call per entry would be slow.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".pending-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class OwnedFolder(HadoopFolder):
    """A uniquely named folder owned by this run, and so the only kind that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

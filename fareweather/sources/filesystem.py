"""Small-file access through the session's Hadoop file systems and their credentials."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_CONCURRENT_RENAMES = 32


class Folder:
    """A folder on any Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._storage = self._hadoop_path(self.location).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._resolve(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subfolder's sorted non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._storage.listStatus(self._resolve(name))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing one."""
        parent, _, _ = name.rpartition("/")
        temp_path = self._resolve(f"{parent}/_draft-{uuid.uuid4().hex}")
        stream = self._storage.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._storage.rename(
            temp_path, self._resolve(name)
        ):
            raise FileExistsError(self.path(name))

    def change_endings(self, old_suffix: str, new_suffix: str) -> None:
        """Replace the suffix of Spark's output files in this folder, renaming them in parallel."""

        def rename(name: str) -> None:
            target = name.removesuffix(old_suffix) + new_suffix
            if not self._storage.rename(self._resolve(name), self._resolve(target)):
                raise OSError(f"{self.path(name)} could not be renamed to {target}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    rename,
                    (name for name in self.names_in("") if name.endswith(old_suffix)),
                )
            )

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the running job."""
        self._storage.delete(self._hadoop_path(self.location), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))

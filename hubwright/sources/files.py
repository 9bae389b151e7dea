"""Directory operations on any Hadoop-compatible file system.

Publishing relies on an atomic rename, as Spark's streaming checkpoints do. Nothing is deleted:
replaced data and output from interrupted runs remain under hidden paths that Spark ignores.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

STAGING_PREFIX = "_staging-"
READY_PREFIX = "_ready-"
BACKUP_FOLDER = "_replaced"


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )
        return sorted(
            entry for entry in entries if "=" in entry or entry[0] not in "_."
        )

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._resolve(name))

    def rename(self, source: str, target: str) -> None:
        """Rename an entry, failing if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._resolve(source), self._resolve(target)
        ):
            raise OSError(f"Cannot move {source} to {target} in {self.path}")

    def set_aside(self, name: str) -> None:
        """Move an entry, if it exists, to a hidden backup directory."""
        if self.exists(name):
            backup_dir = f"{BACKUP_FOLDER}/{uuid4().hex}"
            self.create(backup_dir)
            self.rename(name, f"{backup_dir}/{name}")

    @contextmanager
    def publishing(self, name: str, replace: bool = False) -> Iterator[str]:
        """Yield a hidden staging path and rename it to `name` if the block succeeds."""
        staging_name = STAGING_PREFIX + uuid4().hex
        yield f"{self.path}/{staging_name}"
        if replace and self.exists(name):
            self._replace(staging_name, name)
        else:
            self.rename(staging_name, name)

    def recover(self, name: str) -> None:
        """Finish an interrupted swap if `name` is missing and its replacement is fully written."""
        if self.exists(READY_PREFIX + name) and not self.exists(name):
            # This may race with an active writer, in which case one rename fails harmlessly.
            self._fs.rename(self._resolve(READY_PREFIX + name), self._resolve(name))

    @contextmanager
    def replacing_entries(self, keep_others: bool = True) -> Iterator[str]:
        """Yield a hidden staging path whose entries replace those of the same name on success."""
        staging_name = STAGING_PREFIX + uuid4().hex
        yield f"{self.path}/{staging_name}"
        staged_entries = self.names(staging_name)
        for name in staged_entries:
            self.set_aside(name)
            self.rename(f"{staging_name}/{name}", name)
        for name in () if keep_others else set(self.names()).difference(staged_entries):
            self.set_aside(name)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with self.publishing(name) as staging_path:
            stream = self._fs.create(self._hadoop_path(staging_path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _replace(self, staging_name: str, name: str) -> None:
        """Swap in a staged entry, marking it ready first so that `recover` can finish the swap."""
        ready_name = READY_PREFIX + name
        self.set_aside(ready_name)
        self.rename(staging_name, ready_name)
        self.set_aside(name)
        self.recover(name)
        if self.exists(ready_name):
            raise OSError(f"Cannot move {ready_name} to {name} in {self.path}")

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class Journal:
    """A small, versioned JSON document persisted between job runs. Old versions are retained."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self) -> dict | None:
        versions = self._folder.names()
        return json.loads(self._folder.read_text(versions[-1])) if versions else None

    def write(self, document: dict) -> None:
        versions = self._folder.names()
        next_version = int(versions[-1].removesuffix(".json")) + 1 if versions else 0
        self._folder.write_text(f"{next_version:08d}.json", json.dumps(document))

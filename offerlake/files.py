"""List folders and manage small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, using a Spark session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._java = spark.sparkContext._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        # Join the paths in the JVM, because reading a Java array from Python costs one Py4J call per element.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rsplit("/", 1)[1] for path in listing.split("\0") if path)

    def stamps(self, folder: str) -> dict[str, list[int]]:
        """Return the modification time and size of each data file in a folder."""
        fs, hadoop_path = self.locate(folder)
        statuses = {
            status.getPath().getName(): status for status in fs.listStatus(hadoop_path)
        }
        return {
            name: [status.getModificationTime(), status.getLen()]
            for name, status in statuses.items()
            if name[0] not in "._"
        }

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_bytes(self, path: str, max_bytes: int | None = None) -> bytes:
        """Read an entire file, raising ``ValueError`` if it exceeds ``max_bytes``."""
        fs, hadoop_path = self.locate(path)
        if max_bytes is not None and fs.getFileStatus(hadoop_path).getLen() > max_bytes:
            raise ValueError(f"{path} has more than {max_bytes} bytes")
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                self._class("org.apache.commons.io.IOUtils").toByteArray(stream)
            )
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def publish_json(self, path: str, value: Any) -> None:
        """Atomically create a new JSON file by writing a temporary file and renaming it."""
        fs, hadoop_path = self.locate(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"another writer has published {path}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or folder to a new path."""
        self._class("org.apache.hadoop.fs.FileUtil").copy(
            *self.locate(source),
            *self.locate(target),
            False,
            False,
            self._configuration,
        )

    def locate(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _class(self, name: str) -> Any:
        """Look up a JVM class by its fully qualified name, avoiding a classpath search per package segment."""
        return getattr(self._java, name)


class TempFolder:
    """A randomly named temporary folder. This run owns it, so it is the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/table-{uuid.uuid4().hex}"
        self._system, self._target = HadoopFileSystem(spark).locate(self.path)

    def size(self) -> int:
        """Return the total size of the folder in bytes."""
        return self._system.getContentSummary(self._target).getLength()

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._target)
        self._system.delete(self._target, True)


class Manifest:
    """An atomically updated JSON object, with each version stored as a numbered file under one path."""

    # On some file systems a rename overwrites an existing file, so serialize updates within this process.
    _publishing = threading.Lock()

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._files = HadoopFileSystem(spark)

    def read(self) -> dict[str, Any]:
        """Return the latest version, or an empty dict if there is none."""
        return next(self.history(), {})

    def history(self) -> Iterator[dict[str, Any]]:
        """Iterate over all versions, newest first."""
        return (
            self._files.read_json(self._step(version))
            for version in reversed(self._numbers())
        )

    def update(self, updates: dict[str, Any]) -> None:
        """Merge ``updates`` into a new version. On a write conflict, retry on top of the other writer's changes."""
        while True:
            with self._publishing, suppress(FileExistsError):
                latest_version = max(self._numbers(), default=0)
                current = (
                    self._files.read_json(self._step(latest_version))
                    if latest_version
                    else {}
                )
                return self._files.publish_json(
                    self._step(latest_version + 1), current | updates
                )

    def _numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._files.names(self._path)
            if name.endswith(".json")
        ]

    def _step(self, version: int) -> str:
        return f"{self._path}/{version:09d}.json"


class VersionedFolder:
    """Numbered version folders under one path, where the latest committed version is current.

    An overwrite writes the next version's folder and then its commit file. If the writer fails
    in between, the previous version stays current. Versions are never modified or deleted.
    """

    _COMMIT = "_commit.json"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)

    def current(self) -> tuple[str, dict[str, Any]] | None:
        """Return the current folder and its commit metadata, or ``None`` before the first commit."""
        return next(iter(self.committed(1)), None)

    def committed(self, limit: int) -> list[tuple[str, dict[str, Any]]]:
        """Return up to ``limit`` committed folders with their commit metadata, newest first."""
        committed_folders = (
            folder
            for folder in reversed(self.folders())
            if self._files.exists(f"{folder}/{self._COMMIT}")
        )
        return [
            (folder, self._files.read_json(f"{folder}/{self._COMMIT}"))
            for folder in islice(committed_folders, limit)
        ]

    def folders(self) -> list[str]:
        """Return all version folders, including uncommitted ones, oldest first."""
        return [self._folder(version) for version in self._numbers()]

    @contextmanager
    def next(self) -> Iterator[tuple[str, dict[str, Any]]]:
        """Yield an unused folder and a metadata dict to populate; commit both if the block succeeds."""
        (folder,) = self.unused(1)
        metadata: dict[str, Any] = {}
        yield folder, metadata
        self.commit(folder, metadata)

    def unused(self, count: int) -> list[str]:
        """Return the next ``count`` version folders. Write them in any order, but commit them in the order returned."""
        latest_version = max(self._numbers(), default=0)
        return [
            self._folder(version)
            for version in range(latest_version + 1, latest_version + 1 + count)
        ]

    def commit(self, folder: str, metadata: dict[str, Any]) -> None:
        """Commit a fully written folder, making it the current version."""
        self._files.publish_json(f"{folder}/{self._COMMIT}", metadata)

    def _numbers(self) -> list[int]:
        names = self._files.names(self.path)
        return sorted(
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

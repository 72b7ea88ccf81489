"""Storage-agnostic file operations through Spark's Hadoop FileSystem client."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Directories for staged and superseded data. Spark's readers skip names that start with an underscore.
STAGING, REPLACED = "_staging", "_replaced"

_MAX_PARALLEL_MOVES, _MOVES_PER_THREAD = 64, 4


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Wrapper around the Hadoop FileSystem for ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def parent(self, path: str) -> str:
        return (
            self._system.makeQualified(self._path(path))
            .getParent()
            .toString()
            .rstrip("/")
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def find(self, directory: str, pattern: str) -> list[str]:
        """List the paths under ``directory`` that match a glob pattern."""
        matches = self._system.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return [status.getPath().toString() for status in matches or ()]

    def partitions(
        self, table_path: str, partition_columns: Sequence[str]
    ) -> list[str]:
        """List a table's partition directories, relative to ``table_path``."""
        partition_dirs = self.find(
            table_path, "/".join(f"{column}=*" for column in partition_columns)
        )
        return [
            "/".join(directory.split("/")[-len(partition_columns) :])
            for directory in partition_dirs
        ]

    def touch(self, path: str) -> None:
        self._system.create(self._path(path)).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target path must not exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}.")

    def move_all(self, sources: Sequence[str], targets: Sequence[str]) -> None:
        """Move files in parallel, since each move is a separate storage call."""
        with ThreadPoolExecutor(
            min(_MAX_PARALLEL_MOVES, 1 + len(sources) // _MOVES_PER_THREAD)
        ) as pool:
            list(pool.map(self.move, sources, targets))

    def swap_in(
        self, staging_dir: str, table_path: str, partition_columns: Sequence[str]
    ) -> None:
        """Move staged partitions into the table, backing up any they replace under ``_replaced``."""
        backup_dir = f"{table_path}/{REPLACED}/{staging_dir.rpartition('/')[2]}"
        for partition in self.partitions(staging_dir, partition_columns):
            if self.exists(f"{table_path}/{partition}"):
                self.move(f"{table_path}/{partition}", f"{backup_dir}/{partition}")
            self.move(f"{staging_dir}/{partition}", f"{table_path}/{partition}")

    def delete_on_exit(self, directory: str) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(directory))

    @contextmanager
    def new_folder(self, parent: str, suffix: str) -> Iterator[str]:
        """Yield a unique temporary directory path. It is deleted on success and kept for recovery on failure."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}.{suffix}"
        yield temp_dir
        self._system.delete(self._path(temp_dir), True)

    @contextmanager
    def new_version(self, path: str) -> Iterator[str]:
        """Yield an unused path to write to, whose contents are published at ``path`` on success.

        Any previous version stays readable until then, and is then moved to the sibling ``_replaced`` directory.
        """
        if not self.exists(path):
            yield path
            return
        parent = self.parent(path)
        version = f"{self._path(path).getName()}.{uuid.uuid4().hex}"
        yield f"{parent}/{STAGING}/{version}"
        self.move(path, f"{parent}/{REPLACED}/{version}")
        self.move(f"{parent}/{STAGING}/{version}", path)

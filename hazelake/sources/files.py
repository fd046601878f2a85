"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from contextlib import closing
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in `folder` starting with `prefix`, or [] if `folder` is missing."""
    file_system, pattern = _resolve(spark, f"{folder}/{prefix}*")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(pattern) or []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return [PurePosixPath(status.getPath().toString()) for status in statuses]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a small file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


class RewriteDetector:
    """Detects which of the named subfolders of `parent` are rewritten by tracking a file in each."""

    def __init__(self, spark: SparkSession, parent: str, names: Iterable[str]) -> None:
        self._file_system, hadoop_path = _resolve(spark, parent)
        self._files = {}
        for name in names:
            if statuses := self._file_system.listStatus(hadoop_path.suffix(f"/{name}")):
                self._files[name] = statuses[0].getPath()

    def untouched(self) -> set[str]:
        """Return the subfolders whose tracked file still exists."""
        return {
            name for name, file in self._files.items() if self._file_system.exists(file)
        }


class ManagedFolder:
    """A new, uniquely named folder under `parent`. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

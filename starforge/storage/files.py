"""Manage folders and marker files on any file system that Spark can read.

This module handles only paths and small marker files; table data always goes through Spark.
"""

import json
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Exceptions that a checksummed file system raises when reading a partially written file.
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


@dataclass(frozen=True)
class DirectoryEntry:
    """A file or folder in a directory listing."""

    name: str
    is_folder: bool


class Storage:
    """A wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._temporary_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualify(self, path: str) -> str:
        """Return the fully qualified URI of ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def list_folder(self, path: str) -> list[DirectoryEntry]:
        """List non-hidden entries, sorted by name. A missing folder is treated as empty."""
        fs, hadoop_path = self._locate(path)
        if not fs.isDirectory(hadoop_path):
            return []
        entries = [
            DirectoryEntry(status.getPath().getName(), status.isDirectory())
            for status in fs.listStatus(hadoop_path)
        ]
        visible = [entry for entry in entries if not entry.name.startswith(("_", "."))]
        return sorted(visible, key=lambda entry: entry.name)

    def read_marker(self, path: str) -> str | None:
        """Return the text of a small marker file, or None if there is no such file."""
        fs, hadoop_path = self._locate(path)
        if not fs.isFile(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json_marker(self, path: str) -> Any:
        """Parse a JSON marker file, or return None if it is missing or partially written."""
        try:
            return json.loads(self.read_marker(path) or "null")
        except ValueError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                not in _PARTIAL_WRITE_ERRORS
            ):
                raise
            return None

    def write_marker(self, path: str, text: str) -> None:
        """Write a small marker file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def finished_stamp(self, dataset_path: str) -> str | None:
        """Return a dataset's fingerprint, or None if it is missing, incomplete or outdated.

        A complete dataset is a single file or a folder with a success marker. Rewriting it
        changes the fingerprint.
        """
        fs, hadoop_path = self._locate(dataset_path)
        if fs.isDirectory(hadoop_path):
            hadoop_path = self._path_class(hadoop_path, SUCCESS_MARKER)
        if not fs.isFile(hadoop_path):
            return None
        status = fs.getFileStatus(hadoop_path)
        fingerprint = f"{status.getModificationTime()}:{status.getLen()}"
        return (
            None
            if self.read_marker(_outdated_marker_path(dataset_path)) == fingerprint
            else fingerprint
        )

    def is_finished(self, dataset_path: str) -> bool:
        """Return whether the dataset is complete and not marked as outdated."""
        return self.finished_stamp(dataset_path) is not None

    def mark_outdated(self, dataset_path: str) -> None:
        """Invalidate the current copy of a dataset without deleting it."""
        fingerprint = self.finished_stamp(dataset_path)
        if fingerprint is not None:
            self.write_marker(_outdated_marker_path(dataset_path), fingerprint)

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = join_path(parent, f"starforge-{uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"Cannot create the folder {path}")
        fs.deleteOnExit(hadoop_path)
        self._temporary_folders.add(path)
        return path

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a temporary folder early. It must have been created by this instance."""
        if path not in self._temporary_folders:
            raise ValueError(f"Not a temporary folder of this run: {path}")
        self._temporary_folders.remove(path)
        fs, hadoop_path = self._locate(path)
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)

    def _locate(self, path: str):
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


def _outdated_marker_path(dataset_path: str) -> str:
    folder, separator, name = str(dataset_path).rstrip("/").rpartition("/")
    return f"{folder}{separator}_{name}.outdated"

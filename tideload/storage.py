"""File and directory operations on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def spark_uri(path: str) -> str:
    """Convert `s3://` to `s3a://`, the scheme used by Hadoop's S3 connector."""
    return re.sub(r"\As3://", "s3a://", str(path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat `path` as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A fully qualified file or directory path. Credentials come from the session's Hadoop configuration."""

    uri: str
    _file_system: Any = field(repr=False, compare=False)
    _path_class: Any = field(repr=False, compare=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(spark_uri(path))
        file_system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(
            file_system.makeQualified(hadoop_path).toString(), file_system, path_class
        )

    @staticmethod
    def decoded(file_path: str) -> str:
        """Decode a percent-encoded `_metadata.file_path` value into a normalized URI."""
        return re.sub(r"\A(\w+):///", r"\1:/", unquote(file_path))

    def at(self, uri: str) -> Location:
        """Return the location of another fully qualified URI on the same file system."""
        return replace(self, uri=uri)

    def __truediv__(self, name: str) -> Location:
        return self.at(f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        parent_uri = self.uri.rpartition("/")[0]
        return self.at(
            f"{parent_uri}/"
            if re.fullmatch(r"[^/]*(//[^/]*)?", parent_uri)
            else parent_uri
        )

    def sibling(self, name: str) -> Location:
        return self.parent / name

    @property
    def _path(self) -> Any:
        return self._path_class(self.uri)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._file_system.getContentSummary(self._path).getFileCount()

    def expanded(self) -> list[Location]:
        """Expand this location as a glob pattern and return the matches."""
        return [
            self.at(status.getPath().toString())
            for status in self._file_system.globStatus(self._path) or []
        ]

    def modification_times(self, pattern: str) -> dict[str, float]:
        """Map the name of each match of `pattern` under this directory to its modification time in epoch seconds."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._matches(pattern)
        }

    def glob(self, pattern: str) -> list[Location]:
        """Return the matches of `pattern` under this directory, sorted by name."""
        return [
            self.at(status.getPath().toString()) for status in self._matches(pattern)
        ]

    def last(self, pattern: str) -> Location | None:
        """Return the last match of `pattern` in name order, or None if nothing matches."""
        matches = self._matches(pattern)
        return (
            self.at(matches[len(matches) - 1].getPath().toString()) if matches else None
        )

    def _matches(self, pattern: str) -> Any:
        return (
            self._file_system.globStatus(
                self._path_class(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )

    def data_files(self) -> Iterator[str]:
        """Recursively yield relative file paths, skipping the hidden and metadata files that Spark ignores."""
        for status in self._file_system.listStatus(self._path):
            name = status.getPath().getName()
            if name.startswith(".") or (name.startswith("_") and "=" not in name):
                continue
            if status.isDirectory():
                yield from (
                    f"{name}/{child_path}" for child_path in (self / name).data_files()
                )
            else:
                yield name

    def read_bytes(self, offset: int = 0) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Atomically create this file, which must not already exist."""
        temp_file = self.sibling(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def touch(self) -> None:
        """Create an empty file, overwriting any existing one."""
        self._file_system.create(self._path, True).close()

    def move_to(self, destination: Location) -> None:
        """Rename to `destination`, which must not exist: Hadoop would nest the source inside an existing directory."""
        if destination.exists():
            raise FileExistsError(destination.uri)
        self._file_system.mkdirs(destination._path.getParent())
        if not self._file_system.rename(self._path, destination._path):
            raise OSError(f"Could not move {self} to {destination}")

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Yield a unique subdirectory and delete it on exit. The library deletes only its own temporary paths."""
        temp_dir = self / uuid.uuid4().hex
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._path, True)

    @contextmanager
    def temporary_file(self, prefix: str) -> Iterator[Location]:
        """Yield a new empty file under this directory and delete it on exit."""
        temp_file = self / f"{prefix}{uuid.uuid4().hex}"
        try:
            temp_file.touch()
            yield temp_file
        finally:
            self._file_system.delete(temp_file._path, False)


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. A local session without one is given one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tideload-"))
    return sc.getCheckpointDir()


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the root directory for intermediate tables, which is accessible to all executors."""
    return Location.of(spark, checkpoint_dir(spark)) / "tideload"


def new_workspace_uri(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory URI under the scratch root."""
    return (get_scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}").uri

"""File system access for paths used by both Spark and Python code.

Only Spark reads and writes tables. Small files and folder listings use Hadoop file systems, so they work
on any storage that Spark supports. Media files and archives streamed inside tasks use Arrow file systems.
"""

from __future__ import annotations

import os
import re
import uuid
from abc import ABC, abstractmethod
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import lru_cache
from typing import Any, Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URL = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(.*)", re.DOTALL)
_WRITE_BUFFER_BYTES = 256 * 1024

# Map Hadoop URL schemes and S3 config keys to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ARROW_S3_OPTIONS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


@dataclass(frozen=True)
class Location(ABC):
    """A file or folder. As with Spark paths, `url` is never percent-encoded."""

    url: str

    def __truediv__(self, name: str) -> Self:
        return replace(self, url=f"{self.url}/{name}")

    def subfolders(self) -> list[str]:
        return sorted(name for name, is_folder in self._children().items() if is_folder)

    def data_files(self) -> list[str]:
        """Return the sorted file names in this folder, excluding marker and checksum files."""
        file_names = (
            name for name, is_folder in self._children().items() if not is_folder
        )
        return sorted(name for name in file_names if not name.startswith(("_", ".")))

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def make_folder(self) -> Self: ...

    @abstractmethod
    def remove_folder(self) -> None:
        """Delete the folder recursively. Use only on folders that this process named and created."""

    @abstractmethod
    def move_to(self, target: Location) -> None: ...

    @abstractmethod
    def read_bytes(self) -> bytes: ...

    @abstractmethod
    def write_bytes(self, content: bytes) -> None: ...

    @abstractmethod
    def for_tasks(self) -> ArrowLocation:
        """Return a serializable form of this location for use in Spark tasks."""

    @abstractmethod
    def _children(self) -> dict[str, bool]:
        """Map each direct child's name to whether it is a folder. Empty if this folder doesn't exist."""


@dataclass(frozen=True)
class ArrowLocation(Location):
    """A location backed by an Arrow file system. Derived locations share a connection cache."""

    s3_options: dict[str, str] = field(default_factory=dict, compare=False, repr=False)
    connections: dict[str, tuple[fs.FileSystem, str]] = field(
        default_factory=dict, compare=False, repr=False
    )

    def at(self, url: str) -> Self:
        """Return a location for `url`, on any file system, reusing the S3 options and connections."""
        return replace(self, url=url)

    def info(self) -> fs.FileInfo:
        filesystem, path = self._resolve()
        return filesystem.get_file_info(path)

    def entries(self) -> list[fs.FileInfo]:
        filesystem, path = self._resolve()
        return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def open(self) -> pa.NativeFile:
        filesystem, path = self._resolve()
        return filesystem.open_input_file(path)

    def create(self) -> pa.NativeFile:
        filesystem, path = self._resolve()
        return filesystem.open_output_stream(
            path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        )

    def exists(self) -> bool:
        return self.info().type != fs.FileType.NotFound

    def make_folder(self) -> Self:
        filesystem, path = self._resolve()
        filesystem.create_dir(path)
        return self

    def remove_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete_dir(path)

    def move_to(self, target: Location) -> None:
        filesystem, path = self._resolve()
        filesystem.move(path, self.at(target.url)._resolve()[1])

    def read_bytes(self) -> bytes:
        with self.open() as source:
            return source.read()

    def write_bytes(self, content: bytes) -> None:
        with self.create() as sink:
            sink.write(content)

    def for_tasks(self) -> ArrowLocation:
        return self

    def _children(self) -> dict[str, bool]:
        return {
            entry.base_name: entry.type == fs.FileType.Directory
            for entry in self.entries()
        }

    def _resolve(self) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _URL.fullmatch(self.url).groups(default="")
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self.connections:
            if root.startswith("s3:") and self.s3_options:
                self.connections[root] = fs.S3FileSystem(**self.s3_options), authority
            else:
                self.connections[root] = fs.FileSystem.from_uri(root)
        filesystem, root_path = self.connections[root]
        return filesystem, root_path.rstrip("/") + path


@dataclass(frozen=True)
class HadoopLocation(Location):
    """A location backed by the session's Hadoop file systems, using their configuration and credentials."""

    spark: SparkSession = field(compare=False, repr=False)

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def make_folder(self) -> Self:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)
        return self

    def remove_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete(path, True)

    def move_to(self, target: Location) -> None:
        filesystem, path = self._resolve()
        if not filesystem.rename(path, self._path(target.url)):
            raise OSError(f"could not move {self.url} to {target.url}")

    def read_bytes(self) -> bytes:
        filesystem, path = self._resolve()
        with closing(filesystem.open(path)) as source:
            return bytes(source.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        filesystem, path = self._resolve()
        with closing(filesystem.create(path)) as sink:
            sink.write(content)

    def for_tasks(self) -> ArrowLocation:
        # Arrow doesn't support Hadoop mount tables, so pass it the resolved path.
        filesystem, path = self._resolve()
        url = filesystem.resolvePath(path).toString() if self.exists() else self.url
        return arrow_location(self.spark, url)

    def _children(self) -> dict[str, bool]:
        filesystem, path = self._resolve()
        statuses = filesystem.listStatus(path) if self.exists() else []
        return {status.getPath().getName(): status.isDirectory() for status in statuses}

    def _path(self, url: str) -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{url}/")

    def _resolve(self) -> tuple[Any, Any]:
        path = self._path(self.url)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def resolve_location(
    spark: SparkSession, url: str | os.PathLike | Location
) -> Location:
    """Resolve a path or URL as Spark does, using the default file system if it has no scheme."""
    if isinstance(url, Location):
        return url
    url = _qualify_url(spark, str(url)).rstrip("/")
    # Spark Connect clients can't access the Hadoop API, and locally mounted paths don't need it.
    if url.startswith("file:") or not hasattr(spark, "sparkContext"):
        return arrow_location(spark, url)
    return HadoopLocation(url, spark)


def arrow_location(spark: SparkSession, url: str) -> ArrowLocation:
    """Create an ArrowLocation for a fully qualified URL, using the session's S3 endpoint and credentials."""
    s3_options = {
        option: spark.conf.get(f"spark.hadoop.{name}", None)
        for name, option in _ARROW_S3_OPTIONS.items()
    }
    return ArrowLocation(
        url, {option: value for option, value in s3_options.items() if value}
    )


def needs_ascii_names(spark: SparkSession, folder: Location) -> bool:
    """Return whether Spark can only write ASCII names in `folder`: a locally mounted path without a UTF-8 locale."""
    return folder.url.startswith("file:") and _file_name_encoding(spark) != "UTF-8"


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


@lru_cache(maxsize=8)
def _file_name_encoding(spark: SparkSession) -> str:
    return spark.sql(
        "SELECT java_method('java.lang.System', 'getProperty', 'sun.jnu.encoding')"
    ).first()[0]


def _qualify_url(spark: SparkSession, url: str) -> str:
    if _URL.fullmatch(url):
        return url
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(url)}"
    if not url.startswith("/"):
        raise ValueError(f"{url!r} must be an absolute path or a URL")
    return default_fs.rstrip("/") + url

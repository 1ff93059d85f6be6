"""File utilities for any file system that Spark supports."""

import json
import uuid
from contextlib import closing
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Map Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_metadata(spark: SparkSession, path: str, content: object) -> None:
    """Write ``content`` to a small JSON metadata file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content).encode())


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read a JSON metadata file. Return None if it is missing or empty (an interrupted write)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) or not fs.getFileStatus(hadoop_path).getLen():
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path, including the scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to a PyArrow URI."""
    scheme, _, rest = path.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def locate_in_task(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, without a SparkSession."""
    return FileSystem.from_uri(to_arrow_uri(path))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the sorted partition values directly under ``path``, using only folder names."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.partition("=")[2] for name in names if name.startswith(f"{column}=")
    )


class TemporaryFolder:
    """A unique subfolder, deleted on release or, by default, on exit. ``parent`` is left intact."""

    def __init__(
        self, spark: SparkSession, parent: str, purpose: str, until_exit: bool = True
    ) -> None:
        self.path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        if until_exit:
            self._system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

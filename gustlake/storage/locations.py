"""Path utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable
from functools import lru_cache
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Spark's readers skip names that start with a dot or, except for partitions, an underscore.
_HIDDEN_NAME = re.compile(r"\.|_[^=]*$")

# Spark's default of a week would silently skip a new file with an old modification time.
UNLIMITED_FILE_AGE = "3650000d"

SCRATCH_PREFIX = "_scratch-"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class Location:
    """A file or directory path. Used only for metadata; Spark jobs read and write the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    def absolute(self) -> Location:
        """Return the fully qualified location, including its scheme and absolute path."""
        fs, path = self._hadoop()
        return Location(self.spark, fs.makeQualified(path).toString())

    def scheme(self) -> str:
        """Return the URI scheme, such as `hdfs`, or `file` for a mounted file system."""
        return self.absolute().path.partition(":")[0]

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def create(self) -> Location:
        """Create the directory if it does not exist."""
        fs, path = self._hadoop()
        fs.mkdirs(path)
        return self

    def names(self, hidden: bool = False) -> list[str]:
        """Return the sorted entry names visible to Spark's readers, or only the `hidden` ones."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        # Fetch all paths in one Py4J call; one call per path would take a second per few thousand.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        if not len(paths):
            return []
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[
            1:
        ]
        return sorted(
            name for name in names if bool(_HIDDEN_NAME.match(name)) == hidden
        )

    def is_empty(self) -> bool:
        """Return whether the directory has no visible entries, stopping at the first one found."""
        fs, path = self._hadoop()
        entries = fs.listStatusIterator(path) if fs.exists(path) else None
        while entries and entries.hasNext():
            if not _HIDDEN_NAME.match(entries.next().getPath().getName()):
                return False
        return True

    def stamp_in_order(self, names: Iterable[str]) -> None:
        """Set strictly increasing modification times on the named files, starting from now."""
        for name in names:
            time.sleep(0.001)
            fs, path = (self / name)._hadoop()
            fs.setTimes(path, time.time_ns() // 1_000_000, -1)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def rename(self, target: Location) -> None:
        """Atomically rename this file or directory to `target`, which must not exist."""
        fs, path = self._hadoop()
        _, target_path = target._hadoop()
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        if not fs.rename(path, target_path):
            raise OSError(f"Could not rename {self} to {target}")

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a small text file in the directory."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        fs, path = temp_file._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.rename(self / name)

    def for_tasks(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return an Arrow file system and path for Python tasks, which cannot use Hadoop's API."""
        fs, path = self._hadoop()
        uri = fs.makeQualified(path).toUri()
        if uri.getScheme() == "file":
            return arrow_fs.LocalFileSystem(), uri.getPath()
        scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
        authority = uri.getAuthority() or ""
        return arrow_fs.FileSystem.from_uri(
            f"{scheme}://{authority}{quote(uri.getPath())}"
        )

    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        return _get_hadoop_handles(self.spark, self.path)


class ScratchFolder(Location):
    """A hidden, randomly named temporary directory; the only location the library ever deletes.

    It cannot point to an existing path, so it can only delete data written by the current run.
    """

    def __init__(self, parent: Location):
        super().__init__(
            parent.spark, f"{parent.path}/{SCRATCH_PREFIX}{uuid.uuid4().hex}"
        )

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)


@lru_cache(maxsize=256)
def _get_hadoop_handles(
    spark: SparkSession, text: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path`, cached because every micro-batch needs them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(text)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

"""File operations missing from the DataFrame API, for any file system that Spark can access."""

import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# File stream options. By default, Spark skips files over a week older than the newest it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

MAX_CONCURRENT_CALLS = 8


def escape_glob(path: str) -> str:
    """Escape a path so that Spark and Hadoop do not interpret it as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop file system. Entry names are paths relative to it."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._jvm = spark._jvm
        hadoop_conf = spark._jsc.hadoopConfiguration()
        if options:
            hadoop_conf = self._hadoop("conf.Configuration")(hadoop_conf)
            for key, value in options.items():
                hadoop_conf.set(key, value)
        self._to_path = self._hadoop("fs.Path")
        self._files = self._to_path(path).getFileSystem(hadoop_conf)
        qualified_path = self._files.makeQualified(self._to_path(path)).toString()
        self.path: str = qualified_path.rstrip("/")
        self.url: str = self._to_path(qualified_path).toUri().toString().rstrip("/")

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def _at(self, name: str):
        return self._to_path(self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def url_of(self, name: str) -> str:
        """Return the percent-encoded URL of an entry."""
        return self._at(name).toUri().toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def _texts(self, java_array) -> list[str]:
        # Join in the JVM to avoid a Py4J round trip per element.
        joined = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\0")
        )
        return joined.split("\0") if joined else []

    def _names_of(self, statuses) -> list[str]:
        paths = self._texts(self._hadoop("fs.FileUtil").stat2Paths(statuses))
        return [path[len(self.path) + 1 :] for path in paths]

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [] if statuses is None else sorted(self._names_of(statuses))

    def files_under(self, subdir: str = "") -> Iterator[str]:
        """List files recursively, including hidden files that Spark's own listing skips."""
        statuses = self._files.listStatus(self._at(subdir))
        for name, status_text in zip(self._names_of(statuses), self._texts(statuses)):
            if f"{name}; isDirectory=true" in status_text:
                yield from self.files_under(name)
            else:
                yield name

    def head(self, name: str, num_bytes: int) -> bytes:
        """Read the first bytes of a file, decompressing it if its extension matches a codec."""
        # The local file system cannot build a checksum file path for a name containing a colon.
        fs = (
            self._files.getRawFileSystem()
            if self.url.startswith("file:")
            else self._files
        )
        path = self._at(name)
        codec = self._codecs.getCodec(path)
        stream = fs.open(path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    @cached_property
    def _codecs(self):
        return self._hadoop("io.compress.CompressionCodecFactory")(
            self._files.getConf()
        )

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent directories as needed. Fail if the target exists."""
        target = self._at(new_name)
        if self._files.exists(target):
            raise FileExistsError(self.path_of(new_name))
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"could not rename {self.path_of(name)} to {new_name}")

    def rename_all(self, new_names: Mapping[str, str]) -> None:
        """Rename multiple entries concurrently."""
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            list(pool.map(self.rename, new_names, new_names.values()))

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique temporary name to write to, and delete anything left there on exit."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        try:
            yield temp_name
        finally:
            self._files.delete(self._at(temp_name), True)

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, contents: bytes) -> None:
        """Write a small new file atomically."""
        with self.draft() as temp_name:
            stream = self._files.create(self._at(temp_name), False)
            try:
                stream.write(contents)
            finally:
                stream.close()
            self.rename(temp_name, name)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small new UTF-8 text file atomically."""
        self.write_bytes(name, text.encode())

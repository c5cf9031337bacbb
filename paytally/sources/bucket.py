"""A source for CSV files in a bucket, read directly by the executors."""

import re
import uuid
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from functools import cached_property, reduce
from posixpath import basename, dirname, splitext

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from paytally.operators.rows import create_local_df
from paytally.schemas import LINE_SCHEMA
from paytally.storage.folders import (
    MAX_CONCURRENT_CALLS,
    FILE_STREAM_OPTIONS,
    Folder,
    escape_glob,
)

# Read failure reasons.
MISSING = "missing"
UNREADABLE = "unreadable"

# Exceptions raised when opening a file, planning its scan or executing that scan.
READ_ERRORS = (Py4JJavaError, PySparkException)

# File names that Spark's readers skip or cannot open.
_NEEDS_ALIAS = re.compile(r"(^|/)[._]|:|\._COPYING_$")

_WITHOUT_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def s3_options(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
) -> dict[str, str]:
    """Build options for an S3-compatible store. Omitted values fall back to the cluster config."""
    options = (
        {"fs.s3a.endpoint": endpoint, "fs.s3a.path.style.access": "true"}
        if endpoint
        else {}
    )
    if bool(access_key) != bool(secret_key):
        raise ValueError("give both the access key and the secret key, or neither")
    if access_key:
        options |= {"fs.s3a.access.key": access_key, "fs.s3a.secret.key": secret_key}
    return options


def _with_byte_order_marks(lines_df: DataFrame) -> DataFrame:
    """Restore the UTF-8 BOM that Spark's text reader strips from the first line of each file."""
    indexed_df = lines_df.withColumn("number", monotonically_increasing_id())
    first_row_id = F.min("number").over(Window.partitionBy("url", "split_start"))
    is_first_line = (col("split_start") == 0) & (col("number") == first_row_id)
    bom = when(is_first_line, BOM_UTF8.decode()).otherwise("")
    return indexed_df.withColumn("line_text", concat(bom, "line_text"))


@dataclass(frozen=True)
class Bucket:
    """A reader for files under a directory on any Hadoop file system, e.g. ``s3a://name/prefix``.

    File names are relative paths and may contain any characters. A directory with ``part-*`` files
    and a ``_SUCCESS`` marker, as written by distributed jobs, is treated as one logical file.

    Attributes:
        options: file system settings, such as those returned by ``s3_options``.
        line_end: the line separator.
        ignore: a glob pattern for file names to exclude, such as incomplete uploads.
    """

    spark: SparkSession
    folder: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    line_end: str = "\n"
    ignore: str = ""

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.folder, self.options)

    def contents(self) -> dict[str, list[str]]:
        """Map each logical file name to its underlying objects, including empty files."""
        if not self._root.holds(""):
            raise FileNotFoundError(f"there is no bucket at {self.folder}")
        objects = sorted(self._root.files_under())
        multipart_dirs = {
            dirname(name) for name in objects if name.endswith("/_SUCCESS")
        }
        multipart_dirs &= {
            dirname(name) for name in objects if basename(name).startswith("part-")
        }
        files = defaultdict(list)
        for name in objects:
            is_job_output = basename(name).startswith(("part-", "_SUCCESS"))
            if not is_job_output or dirname(name) not in multipart_dirs:
                files[name].append(name)
            elif basename(name) != "_SUCCESS":
                files[dirname(name)].append(name)
        return {
            name: files[name]
            for name in sorted(files)
            if not fnmatchcase(name, self.ignore)
        }

    def listing(self, file_names: Iterable[str] | None = None) -> DataFrame:
        """Return a ``file_name`` row for every file, or for names already listed by ``contents``."""
        rows = [
            (name,) for name in (self.contents() if file_names is None else file_names)
        ]
        return create_local_df(self.spark, rows, "file_name string")

    def arrivals(self) -> DataFrame:
        """Return a stream with the ``path`` of each existing or new object that Spark discovers."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        reader = self.spark.readStream.format("binaryFile").schema(schema)
        objects_df = reader.options(**self.options, **FILE_STREAM_OPTIONS).load(
            self._path("")
        )
        return objects_df.select("path")

    def read_lines(self, files: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
        """Read all files, or a subset of ``contents``, as ``file_name`` and ``line_text`` rows.

        Lines are read verbatim, and large objects are divided into input splits.
        """
        files = self.contents() if files is None else files
        part_to_file = {part: name for name, parts in files.items() for part in parts}
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            heads = list(
                pool.map(
                    lambda part: self._root.head(part, len(BOM_UTF8)), part_to_file
                )
            )
        scan_groups = defaultdict(list)
        for (part, name), head in zip(part_to_file.items(), heads):
            scan_groups[
                bool(_NEEDS_ALIAS.search(part)), head == BOM_UTF8, part != name
            ].append(part)
        scans = [
            self._scan(parts, *scan_flags) for scan_flags, parts in scan_groups.items()
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_local_df(self.spark, [], LINE_SCHEMA)
        )

    def failures(self, files: Mapping[str, Sequence[str]]) -> dict[str, str]:
        """Map failing files to 'missing' or 'unreadable'. Empty only if every file is readable.

        Most failures occur on open. Only if all files open are they bisected to find corrupt data.
        """
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            reasons = dict(zip(files, pool.map(self._failure_to_open, files.values())))
        open_failures = {name: reason for name, reason in reasons.items() if reason}
        return open_failures or dict.fromkeys(
            self._damaged(list(files.items())), UNREADABLE
        )

    def _failure_to_open(self, parts: Sequence[str]) -> str | None:
        for part in parts:
            try:
                self._root.head(part, len(BOM_UTF8))
            except READ_ERRORS:
                return UNREADABLE if self._root.holds(part) else MISSING
        return None

    def _damaged(self, files: list[tuple[str, Sequence[str]]]) -> list[str]:
        try:
            self.read_lines(dict(files)).count()
        except READ_ERRORS as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            if not (mid := len(files) // 2):
                return [name for name, _ in files]
            return self._damaged(files[:mid]) + self._damaged(files[mid:])
        return []

    def _path(self, name: str) -> str:
        return escape_glob(self._root.path_of(name))

    def _scan(
        self, objects: list[str], needs_alias: bool, has_bom: bool, is_multipart: bool
    ) -> DataFrame:
        paths, options, name_col = (
            self._by_alias(objects) if needs_alias else self._by_name(objects)
        )
        reader = self.spark.read.schema("line_text string").options(
            **self.options, **options
        )
        lines_df = reader.text(
            paths, lineSep=self.line_end, recursiveFileLookup=True
        ).selectExpr(
            "line_text",
            "_metadata.file_path AS url",
            "_metadata.file_block_start AS split_start",
        )
        if has_bom:
            lines_df = _with_byte_order_marks(lines_df)
        if is_multipart:
            name_col = regexp_replace(name_col, "/[^/]*$", "")
        return lines_df.select(name_col.alias("file_name"), "line_text")

    def _by_name(self, objects: list[str]) -> tuple[list[str], dict[str, str], Column]:
        """Return scan paths, reader options and a column deriving the object name from ``url``."""
        # This is evaluated per row, so slice bytes and URL-decode only the names that need it.
        url_bytes = col("url").cast("binary")
        encoded = substr(url_bytes, lit(len(self._root.url.encode()) + 2)).cast(
            "string"
        )
        decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
        name_col = when(encoded.contains("%"), decoded).otherwise(encoded)
        return list(map(self._path, objects)), {}, name_col

    def _by_alias(self, objects: list[str]) -> tuple[list[str], dict[str, str], Column]:
        """Like ``_by_name``, but use a ViewFs mount table to give each object a numeric alias."""
        mount_table = f"bucket{uuid.uuid4().hex}"
        # Keep the extension because it determines the compression codec.
        extensions = (
            re.sub(r"[^A-Za-z0-9]", "", splitext(name)[1]) for name in objects
        )
        aliases = [
            f"/{index}.{extension}" for index, extension in enumerate(extensions)
        ]
        mount_links = {
            f"fs.viewfs.mounttable.{mount_table}.link.{alias}": self._root.url_of(name)
            for alias, name in zip(aliases, objects)
        }
        index_col = substring_index(substring_index("url", "/", -1), ".", 1).cast("int")
        paths = [f"viewfs://{mount_table}{alias}" for alias in aliases]
        return paths, mount_links | _WITHOUT_LOCAL_CHECKSUMS, lit(objects)[index_col]

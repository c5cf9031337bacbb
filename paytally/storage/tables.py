"""Parquet tables with idempotent writes.

Spark writes to a hidden temporary directory, and a final rename commits the whole write. Committed
files are never modified or deleted, so a failed job cannot corrupt a table and readers need no
locks. Like Structured Streaming checkpoints, this requires a file system that supports atomic
renames.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from itertools import count
from posixpath import basename, dirname, join
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from paytally.operators.days import DAY, collect_distinct_days, with_day
from paytally.operators.joins import join_null_safe
from paytally.operators.rows import create_local_df
from paytally.storage.folders import FILE_STREAM_OPTIONS, Folder, escape_glob
from paytally.storage.shared import cached

_log = logging.getLogger(__name__)

_DECLARATION_FILE = "_declaration.json"
_ATTEMPTS_DIR = "_attempts"
_COMMITS_DIR = "_batches"
_MANIFEST_FILE = "_contents.json"

# A commit file lists the folders that its batch adds and those that it supersedes.
_COMMIT_SCHEMA = "adds array<string>, retires array<string>"

# Spark's placeholder for null in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ONE_OFF_PREFIX = "once-"
_COMPACTED_PREFIX = "compacted-"


class Sink(Protocol):
    """A destination that writes each named batch at most once."""

    def append(self, df: DataFrame, batch: str) -> None:
        """Append the rows, unless a batch with this name is already committed."""


@dataclass(frozen=True)
class BatchStream:
    """A stream of a table's committed batches, for use with ``StreamRunner``.

    ``receipts`` streams the commit files, and ``rows_of`` reads the data for a micro-batch of them.
    """

    receipts: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


def new_batch_name(job_name: str) -> str:
    """Generate a unique one-off batch name. A failed one-off batch does not block other jobs."""
    return f"{_ONE_OFF_PREFIX}{job_name}-{uuid.uuid4().hex}"


def is_one_off(batch: str) -> bool:
    """Return whether the batch name was generated by ``new_batch_name``."""
    return batch.startswith(_ONE_OFF_PREFIX)


def day_of_folder(folder: str) -> date | None:
    """Parse the day from a partition or its subfolder. Return None for the null partition."""
    value = folder.partition("/")[0].removeprefix(f"{DAY}=")
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def is_compacted(folder: str) -> bool:
    """Return whether the folder was written by ``Table.rewrite``."""
    return _parse_attempt_name(folder).startswith(_COMPACTED_PREFIX)


def _parse_partition_days(folders: Iterable[str]) -> set[date]:
    return set(map(day_of_folder, folders)) - {None}


def _parse_attempt_name(folder: str) -> str:
    return basename(folder).removeprefix("batch=")


def _format_attempt_name(batch: str, prior_attempts: int) -> str:
    return f"{batch}~{prior_attempts}" if prior_attempts else batch


def _parse_batch_name(attempt: str) -> str:
    return attempt.partition("~")[0]


def _prune_partitions(
    partitions: Iterable[str], days: Container[date] | None
) -> list[str]:
    return [name for name in partitions if days is None or day_of_folder(name) in days]


@dataclass(frozen=True)
class _ParquetTable:
    """Base class for Parquet tables. An unpartitioned table has a single partition named ''.

    Attributes:
        schema: the stored columns.
        day_of: the time column whose calendar day partitions the table. Rows where it is null go
            to the null partition.
        sort_by: the columns to sort by within each file.
        defaults: SQL expressions for the columns that a writer may omit.
        small: whether each write always fits in one file per partition, as with the mart.
        rebalance: whether to shuffle rows by day before writing. Otherwise, each input partition
            produces one file per day.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_of: str | None = None
    sort_by: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    small: bool = False
    rebalance: bool = True

    # The partition column that identifies which write produced a row.
    _WRITE: ClassVar[StructField]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table, or validate the schema and layout of an existing one."""
        declaration = {
            "columns": {
                column.name: column.dataType.simpleString() for column in self.schema
            },
            "partitioned_by_day_of": self.day_of,
            "sorted_by": list(self.sort_by),
        }
        if not self._folder.holds(_DECLARATION_FILE):
            self._folder.write_text(
                _DECLARATION_FILE, json.dumps(declaration, indent=2)
            )
        elif json.loads(self._folder.read_text(_DECLARATION_FILE)) != declaration:
            raise ValueError(
                f"{self.path} was created with other columns or another layout"
            )

    def _partitions(self, folder: str = "") -> list[str]:
        if not self.day_of:
            return [""]
        return [basename(name) for name in self._folder.names(join(folder, f"{DAY}=*"))]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        partition_fields = [StructField(DAY, DateType())] if self.day_of else []
        schema = StructType([*self.schema, *partition_fields, self._WRITE])
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(
            *[escape_glob(self._folder.path_of(name)) for name in folders]
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        input_cols = set(df.columns)
        defaults = {
            name: sql for name, sql in self.defaults.items() if name not in input_cols
        }
        types = {column.name: column.dataType.simpleString() for column in self.schema}
        return df.selectExpr(
            *[
                f"CAST({defaults.get(name, name)} AS {types[name]}) AS {name}"
                for name in types
            ]
        )

    def _by_day(self, df: DataFrame) -> DataFrame:
        df = with_day(df, self.day_of)
        if self.small:
            df = df.repartition(self.spark.sparkContext.defaultParallelism, DAY)
        elif self.rebalance:
            # Unlike repartition, rebalance splits a skewed day across as many tasks as needed.
            df = df.hint("rebalance", DAY)
        return df.sortWithinPartitions(DAY, *self.sort_by)

    def _in_sql(self, file_format: str, name: str = "") -> str:
        return f"{file_format}.`{escape_glob(self._folder.path_of(name)).replace('`', '``')}`"

    def _write_no_rows(self, name: str) -> None:
        # SQL on a path infers the schema from a data file, which an empty table would lack.
        create_local_df(self.spark, [], self.schema).write.parquet(
            self._folder.path_of(name), "ignore"
        )

    @contextmanager
    def _drafted(self, df: DataFrame) -> Iterator[str]:
        df = self._conform(df)
        if self.day_of:
            writer = self._by_day(df).write.partitionBy(DAY)
        else:
            writer = (df.coalesce(1) if self.small else df.hint("rebalance")).write
        with self._folder.draft() as temp_dir:
            writer.parquet(self._folder.path_of(temp_dir))
            yield temp_dir


class Table(_ParquetTable):
    """An append-only table of named batches, laid out as ``day=<date>/batch=<name>``.

    A batch becomes visible atomically when its commit file appears. Reading specific days lists
    only their folders, regardless of how much history the table has.
    """

    _WRITE = StructField("batch", StringType())
    _NO_ROWS = f"{DAY}={_NULL_PARTITION}/batch=_schema"

    def append(
        self, df: DataFrame, batch: str, pre_commit: Callable[[], object] = lambda: None
    ) -> None:
        """Append the rows, unless a batch with this name is already committed.

        ``pre_commit`` runs between the write and the commit. If it raises, the commit is aborted.
        """
        if not re.fullmatch(r"\w[\w.-]*", batch, re.ASCII) or batch.startswith(
            _COMPACTED_PREFIX
        ):
            raise ValueError(f"not a plain batch name: {batch!r}")
        self._store(df, batch, [], lambda _: pre_commit())

    def rewrite(
        self,
        folders: Sequence[str],
        df: DataFrame,
        check: Callable[[list[str]], object],
    ) -> None:
        """Replace the given folders with ``df``, unless ``check`` raises for the new folders.

        The original batches keep their commit files, so they are not written or streamed again.
        """
        compaction_id = (
            sum(name.startswith(_COMPACTED_PREFIX) for name in self._receipts()) + 1
        )
        # Carry forward what these folders superseded, so it stays hidden after they expire.
        partitions = set(map(dirname, folders))
        superseded = [
            name for name in self._retired_by(folders) if dirname(name) in partitions
        ]
        self._store(
            df,
            f"{_COMPACTED_PREFIX}{compaction_id:09d}",
            [*folders, *superseded],
            check,
        )

    def _store(
        self,
        df: DataFrame,
        batch: str,
        superseded: list[str],
        check: Callable[[list[str]], object],
    ) -> None:
        # Each attempt first lists its own folders in an attempt file, which is renamed to commit.
        prior_attempts, is_committed = self._progress(batch)
        if is_committed:
            _log.info("%s already holds batch %s", self.path, batch)
            return
        attempt = _format_attempt_name(batch, prior_attempts)
        with self._drafted(df) as temp_dir:
            added = [
                join(name, f"batch={attempt}") for name in self._partitions(temp_dir)
            ]
            commit_json = json.dumps({"adds": added, "retires": superseded})
            self._folder.write_text(join(_ATTEMPTS_DIR, attempt), commit_json)
            self._folder.rename_all(
                {join(temp_dir, dirname(name)): name for name in added}
            )
        check(added)
        if self._progress(batch) != (prior_attempts + 1, False):
            raise FileExistsError(
                f"another job is writing batch {batch} to {self.path}"
            )
        self._folder.rename(join(_ATTEMPTS_DIR, attempt), join(_COMMITS_DIR, attempt))
        _log.info("%s stored batch %s", self.path, batch)

    def _progress(self, batch: str) -> tuple[int, bool]:
        """Return the batch's number of uncommitted attempts and whether the next one committed."""
        exists = self._folder.holds
        num_attempts = next(
            n
            for n in count()
            if not exists(join(_ATTEMPTS_DIR, _format_attempt_name(batch, n)))
        )
        return num_attempts, exists(
            join(_COMMITS_DIR, _format_attempt_name(batch, num_attempts))
        )

    def _note(self, name: str) -> dict[str, list[str]]:
        return json.loads(self._folder.read_text(name))

    def _receipts(self) -> set[str]:
        return set(map(basename, self._folder.names(f"{_COMMITS_DIR}/*")))

    def _written_by(self, batches: Iterable[str]) -> list[str]:
        attempts = (
            _format_attempt_name(batch, self._progress(batch)[0]) for batch in batches
        )
        return [
            name
            for attempt in attempts
            for name in self._note(join(_COMMITS_DIR, attempt))["adds"]
        ]

    def _retired_by(self, folders: Iterable[str]) -> set[str]:
        attempts = {_parse_attempt_name(name) for name in folders if is_compacted(name)}
        return {
            name
            for attempt in attempts
            for name in self._note(join(_COMMITS_DIR, attempt))["retires"]
        }

    def _all_folders(self, days: Container[date] | None = None) -> list[str]:
        if days is None:
            return self._folder.names(f"{DAY}=*/batch=*" if self.day_of else "batch=*")
        partitions = ",".join(_prune_partitions(self._partitions(), days))
        return self._folder.names(f"{{{partitions}}}/batch=*") if partitions else []

    def holds(self, batch: str) -> bool:
        """Return whether a batch with this name is committed."""
        return self._progress(batch)[1]

    def batches(self) -> set[str]:
        """Return the names of the committed batches, including empty ones."""
        return {
            _parse_batch_name(name)
            for name in self._receipts()
            if not name.startswith(_COMPACTED_PREFIX)
        }

    def folders(self, days: Container[date] | None = None) -> list[str]:
        """List the active data folders, optionally limited to ``days``."""
        # List commits first: a batch committed by now is complete in any later folder listing.
        commits = self._receipts()
        committed = [
            name
            for name in self._all_folders(days)
            if _parse_attempt_name(name) in commits
        ]
        return sorted(set(committed) - self._retired_by(committed))

    def days(self, candidate_days: Container[date] | None = None) -> set[date]:
        """Return the days that have rows, using metadata only."""
        return _parse_partition_days(self.folders(candidate_days))

    def days_of_batches(self, batches: Iterable[str]) -> set[date]:
        """Return the days that the given committed batches wrote to, using metadata only."""
        return _parse_partition_days(self._written_by(batches))

    def unfinished_days(self) -> set[date]:
        """Return the days affected by uncommitted batches that will be retried."""
        batch_by_path = {
            path: _parse_batch_name(basename(path))
            for path in self._folder.names(f"{_ATTEMPTS_DIR}/*")
        }
        return _parse_partition_days(
            name
            for path, batch in batch_by_path.items()
            if not batch.startswith((_ONE_OFF_PREFIX, _COMPACTED_PREFIX))
            and not self.holds(batch)
            for name in self._note(path)["adds"]
        )

    def superseded(self) -> list[str]:
        """List the folders left by compaction and failed attempts, for a retention policy.

        A stream that has not yet reached a compacted batch still needs its original folders.
        """
        committed_batches = set(map(_parse_batch_name, self._receipts()))
        candidates = {
            name
            for name in self._all_folders()
            if _parse_batch_name(_parse_attempt_name(name)) in committed_batches
        }
        return [
            self._folder.path_of(name)
            for name in sorted(candidates.difference(self.folders()))
        ]

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, including the ``day`` and ``batch`` columns."""
        return self._read(folders).withColumn("batch", substring_index("batch", "~", 1))

    def read(self, days: Container[date] | None = None) -> DataFrame:
        """Read the table with its ``day`` and ``batch`` columns, optionally limited to ``days``."""
        return self.read_folders(self.folders(days))

    def read_batches(
        self, batches: Iterable[str], at_hand: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Read the given committed batches.

        DataFrames in ``at_hand`` are reused instead of read back, and must have all columns.
        """
        batches, at_hand = list(batches), at_hand or {}
        df = self.read_folders(
            self._written_by(name for name in batches if name not in at_hand)
        )
        for name in batches:
            if name in at_hand:
                df = df.unionByName(self._as_stored(at_hand[name], name))
        return df

    def _as_stored(self, df: DataFrame, batch: str) -> DataFrame:
        # Require every column, since a re-evaluated default may differ from the stored value.
        df = self._conform(df.select(*self.schema.names)).withColumn(
            "batch", lit(batch)
        )
        return with_day(df, self.day_of) if self.day_of else df

    def read_without(self, batch: str, days: Container[date]) -> DataFrame:
        """Read the given days, excluding one batch.

        Use this when a batch depends on existing data, so that a replay sees the same rows.
        """
        return self.read(days).filter(col("batch") != batch)

    def files(self, folders: Sequence[str]) -> DataFrame:
        """Return the ``day`` and the ``length`` in bytes of each file in the given folders."""
        if not folders:
            return create_local_df(self.spark, [], f"{DAY} date, length long")
        reader = self.spark.read.format("binaryFile").option(
            "basePath", self._folder.path
        )
        files = reader.load(
            [escape_glob(self._folder.path_of(name)) for name in folders]
        )
        return files.select(col(DAY).cast("date"), "length")

    def stream(self) -> BatchStream:
        """Stream existing and future batches, delivering each one in full and exactly once."""

        def read_committed_rows(commits: DataFrame) -> DataFrame:
            appends = [commit for commit in commits.collect() if not commit.retires]
            return self.read_folders(
                [name for commit in appends for name in commit.adds]
            )

        self._folder.make(_COMMITS_DIR)
        reader = self.spark.readStream.schema(_COMMIT_SCHEMA).options(
            **FILE_STREAM_OPTIONS
        )
        return BatchStream(
            reader.json(escape_glob(self._folder.path_of(_COMMITS_DIR))),
            read_committed_rows,
        )

    def watch(self) -> DataFrame:
        """Return an at-least-once file stream, for aggregations unaffected by duplicates."""
        self.create()
        reader = self.spark.readStream.schema(self.schema).options(
            **FILE_STREAM_OPTIONS
        )
        return reader.parquet(escape_glob(self._folder.path))

    def live_query(self) -> str:
        """Build Spark SQL that selects the current rows and their ``day`` as of query time."""
        self._folder.make(_COMMITS_DIR)
        self._write_no_rows(self._NO_ROWS)
        commit_files = self._in_sql("text", _COMMITS_DIR)
        commits = (
            f"(SELECT from_json(value, '{_COMMIT_SCHEMA}') AS r FROM {commit_files})"
        )
        return f"""
            SELECT {", ".join(self.schema.names)}, CAST({DAY} AS DATE) AS {DAY}
            FROM {self._in_sql("parquet")}
            WHERE '{DAY}=' || coalesce(CAST({DAY} AS STRING), '{_NULL_PARTITION}') || '/batch=' || batch IN (
                SELECT explode(r.adds) FROM {commits}
                EXCEPT SELECT explode(r.retires) FROM {commits}
            )
        """


class VersionedTable(_ParquetTable):
    """A table whose writes overwrite day partitions, or the whole table if it is unpartitioned.

    Each write commits atomically as ``version=<number>/day=<date>``, with a manifest mapping each
    day to its current version. If two jobs write concurrently, the second one fails.
    """

    _WRITE = StructField("version", IntegerType())

    def _versions(self) -> list[str]:
        return self._folder.names("version=*")

    def _latest(self) -> tuple[int, dict[str, str]]:
        if not (versions := self._versions()):
            return 0, {}
        manifest = json.loads(
            self._folder.read_text(join(versions[-1], _MANIFEST_FILE))
        )
        return int(versions[-1].removeprefix("version=")), manifest

    def version(self) -> int:
        """Return the latest version number, or 0 before the first write."""
        latest_version, _ = self._latest()
        return latest_version

    def days(self) -> set[date]:
        """Return the days that have rows, using metadata only."""
        _, manifest = self._latest()
        return _parse_partition_days(manifest)

    def read(self, days: Container[date] | None = None) -> DataFrame:
        """Read the current rows with ``day`` and ``version``, optionally limited to ``days``."""
        _, manifest = self._latest()
        return self._read(
            [join(manifest[name], name) for name in _prune_partitions(manifest, days)]
        )

    def replace(self, df: DataFrame, days: Container[date] = ()) -> None:
        """Overwrite the day partitions present in ``df``, and clear any others in ``days``."""
        latest_version, manifest = self._latest()
        version_dir = f"version={latest_version + 1:09d}"
        retained = {
            name: manifest[name]
            for name in manifest
            if name and day_of_folder(name) not in days
        }
        with self._drafted(df) as temp_dir:
            new_manifest = retained | dict.fromkeys(
                self._partitions(temp_dir), version_dir
            )
            if new_manifest != manifest:
                self._folder.write_text(
                    join(temp_dir, _MANIFEST_FILE),
                    json.dumps(new_manifest, sort_keys=True),
                )
                self._folder.rename(temp_dir, version_dir)
                _log.info("%s stored version %d", self.path, latest_version + 1)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert one row per key, which must include the time column. Other days are unchanged."""
        with cached(changes, eager=False):
            existing = self.read(collect_distinct_days(changes, self.day_of))
            unchanged = join_null_safe(
                existing, changes.select(*keys), keys, "left_anti"
            )
            self.replace(unchanged.unionByName(changes, allowMissingColumns=True))

    def live_query(self) -> str:
        """Build Spark SQL for the latest version of each day. Assumes days are never cleared."""
        if not self._versions():
            with self._folder.draft() as temp_dir:
                self._write_no_rows(f"{temp_dir}/{DAY}={_NULL_PARTITION}")
                self._folder.write_text(join(temp_dir, _MANIFEST_FILE), "{}")
                self._folder.rename(temp_dir, f"version={0:09d}")
        return f"""
            SELECT {", ".join(self.schema.names)}
            FROM (
                SELECT *, max(version) OVER (PARTITION BY {DAY}) AS newest
                FROM {self._in_sql("parquet")}
            )
            WHERE version = newest
        """

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention policy to expire."""
        old_versions = self._versions()[:-1]
        _, manifest = self._latest()
        active_versions, folders = set(manifest.values()), []
        for version in old_versions:
            if version in active_versions:
                partitions = self._partitions(version)
                folders += [
                    join(version, day)
                    for day in partitions
                    if manifest.get(day) != version
                ]
            else:
                folders.append(version)
        return [self._folder.path_of(name) for name in folders]

"""Job state persisted between runs."""

import json
from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from posixpath import basename
from typing import Any

from pyspark.sql import SparkSession

from paytally.storage.folders import Folder


class Journal:
    """A job's write-ahead log, with one small, sequentially numbered JSON file per batch.

    A job that writes to several tables logs what a batch covers before the first write. After a
    failure it reads the entry and replays the batch with the same ID, so tables that already have
    the batch skip it and the others catch up. Only one run of the job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str, job_name: str):
        self._folder = Folder(spark, f"{path}/{job_name}")
        self._job = job_name

    def _batches(self) -> list[str]:
        return [name.removesuffix(".json") for name in self._folder.names("*.json")]

    def add(self, entry: Any) -> str:
        """Write the journal entry for the next batch and return its batch ID."""
        batch_id = f"{self._job}-{len(self._batches()) + 1:09d}"
        self._folder.write_text(f"{batch_id}.json", json.dumps(entry))
        return batch_id

    def _work(self, batch_id: str) -> Any:
        return json.loads(self._folder.read_text(f"{batch_id}.json"))

    def entries(self, skip: Container[str] = ()) -> dict[str, Any]:
        """Return entries keyed by batch ID, oldest first, excluding the IDs in ``skip``."""
        return {
            batch_id: self._work(batch_id)
            for batch_id in self._batches()
            if batch_id not in skip
        }

    def latest(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        batch_ids = self._batches()
        return self._work(batch_ids[-1]) if batch_ids else None


class CompletionMarkers:
    """Markers for processed names, stored as empty directories so that one listing finds them all."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def open_among(self, names: Iterable[str]) -> set[str]:
        """Return the given names that are not yet marked as complete."""
        return set(names).difference(self._folder.names("*"))

    def tick(self, names: Iterable[str]) -> None:
        """Permanently mark the given names as complete."""
        for name in names:
            self._folder.make(name)


class PendingLoads:
    """A tracker for unfinished multi-table loads and the days they affect."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @contextmanager
    def during(self, batch_id: str, days: Iterable[date]) -> Iterator[None]:
        """Mark a load as pending until this block, or a retry of the same batch, succeeds."""
        open_marker = f"open/{batch_id}"
        closed_marker = f"closed/{batch_id}"
        is_replay = self._folder.holds(closed_marker)
        if not is_replay and not self._folder.holds(open_marker):
            self._folder.write_text(open_marker, json.dumps(sorted(map(str, days))))
        yield
        if not is_replay:
            self._folder.rename(open_marker, closed_marker)

    def days(self) -> dict[str, set[date]]:
        """Return the days affected by each pending load, keyed by batch ID."""
        return {
            basename(marker): set(
                map(date.fromisoformat, json.loads(self._folder.read_text(marker)))
            )
            for marker in self._folder.names("open/*")
        }

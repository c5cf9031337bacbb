"""Merge-on-read tables with one row per key, stored as changelogs so that writes only append."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paytally.storage.tables import Table

_MIN_BATCHES_TO_COMPACT = 8


@dataclass(frozen=True)
class ChangeTable:
    """A changelog whose batches are merged into the current state on read.

    Attributes:
        changes: the underlying table, which is not partitioned by date.
        fold: merges changes into the current state. It must be insensitive to row order and
            duplicates, and must accept its own output as input.
    """

    changes: Table
    fold: Callable[[DataFrame], DataFrame]

    def append(self, changes_df: DataFrame, batch_id: str) -> None:
        """Append changes without reading existing rows, skipping a batch ID that is already stored.

        The table is compacted each time its batch count doubles, so the amortized overhead per
        batch is constant.
        """
        self.changes.append(changes_df, batch_id)
        compaction_threshold = max(
            _MIN_BATCHES_TO_COMPACT, len(self.changes.batches()) / 2
        )
        if len(self.changes.folders()) >= compaction_threshold:
            self.compact()

    def read(self) -> DataFrame:
        """Merge all changes and return the current state."""
        return self._folded(self.changes.folders())

    def compact(self) -> None:
        """Replace the accumulated changes with the current state."""
        if len(folders := self.changes.folders()) > 1:
            self.changes.rewrite(folders, self._folded(folders), check=lambda _: None)

    def _folded(self, folders: list[str]) -> DataFrame:
        return self.fold(
            self.changes.read_folders(folders).select(*self.changes.schema.names)
        )

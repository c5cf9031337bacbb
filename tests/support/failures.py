"""Fault injection helpers that fail a job at a specific step."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from paytally.storage.folders import Folder


@contextmanager
def failing_write(table, method="append"):
    """Fail writes to the given table and assert that the block raises the injected error."""
    original_write = getattr(type(table), method)

    def patched_write(self, *args):
        if self == table:
            raise OSError("this write was made to fail")
        original_write(self, *args)

    with patch.object(type(table), method, patched_write):
        with pytest.raises(Exception, match="this write was made to fail"):
            yield


@contextmanager
def _inject_rename_failure(prefix):
    original_rename = Folder.rename

    def patched_rename(self, name, new_name):
        if new_name.startswith(prefix):
            raise OSError("this rename was made to fail")
        original_rename(self, name, new_name)

    with patch.object(Folder, "rename", patched_rename):
        with pytest.raises(Exception, match="this rename was made to fail"):
            yield


def inject_partition_write_failure(day):
    """Fail the write of only the given day's partition and assert that the block raises."""
    return _inject_rename_failure(f"day={day}/")


def inject_failure_before_commit():
    """Fail between writing the data and its commit marker, and assert that the block raises."""
    return _inject_rename_failure("_batches/")


def fail_first_task_attempt(df):
    """Return an equivalent DataFrame whose tasks fail at the end of their first attempt."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task was made to fail")

    return df.mapInArrow(fail_after_last_batch, df.schema)

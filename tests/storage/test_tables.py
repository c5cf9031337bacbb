from datetime import date
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from paytally.operators.days import DayRange
from paytally.storage.changes import ChangeTable
from paytally.storage.tables import Table, VersionedTable
from tests.support.failures import (
    inject_partition_write_failure,
    fail_first_task_attempt,
)
from tests.support.results import values

SCHEMA = "id long, time timestamp_ntz"
FIRST, SECOND, THIRD = (date(2022, 10, day) for day in (1, 2, 3))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "a [table] {*}"


@pytest.fixture
def table(spark, folder):
    return Table(spark, str(folder), StructType.fromDDL(SCHEMA), "time", ["id"])


@pytest.fixture
def versioned(spark, folder):
    return VersionedTable(spark, str(folder), StructType.fromDDL(SCHEMA), "time")


@pytest.fixture
def rows(make):
    """Return a factory that builds a DataFrame from (id, day) pairs."""
    return lambda *pairs: make.rows(
        SCHEMA, *[(key, day and str(day)) for key, day in pairs]
    )


def test_append_writes_sorted_rows_to_hive_style_partitions(table, folder, rows):
    table.create()
    table.append(rows((3, FIRST), (1, FIRST), (2, SECOND), (2, FIRST)), "007")
    (file,) = folder.glob("day=2022-10-01/batch=007/*.parquet")
    assert pq.ParquetFile(file).read()["id"].to_pylist() == [1, 2, 3]
    assert ds.dataset(folder, partitioning="hive").count_rows() == 4
    assert values(table.read({SECOND}), "id", "day", "batch") == [
        (2, "2022-10-02", "007")
    ]
    assert len(table.read({SECOND}).inputFiles()) == 1


def test_read_batches_uses_provided_dataframe_instead_of_scanning_files(table, rows):
    new_df = rows((1, FIRST), (1, FIRST), (None, date(1582, 10, 10)), (2, None))
    table.append(rows((3, SECOND)), "old")
    table.append(new_df, "new")
    combined_df = table.read_batches(
        ["old", "new"], at_hand={"new": new_df, "unasked": new_df}
    )
    assert values(combined_df) == values(table.read())
    assert len(combined_df.inputFiles()) == 1


def test_append_is_idempotent_even_for_empty_batches(table, rows):
    assert values(table.read()) == []
    table.append(rows((1, FIRST), (1, FIRST)), "full")
    table.append(rows(), "empty")
    for batch in ("full", "empty"):
        table.append(rows((9, THIRD)), batch)
    assert table.batches() == {"full", "empty"}
    assert table.days() == table.days_of_batches(["full", "empty"]) == {FIRST}
    assert values(table.read_batches(["full", "empty"]), "id") == [1, 1]


def test_null_partition_is_readable_but_excluded_from_days(table, rows):
    table.append(rows((1, FIRST), (2, None)), "one")
    assert values(table.read(), "id", "day") == [(1, "2022-10-01"), (2, None)]
    assert table.days() == {FIRST} and values(
        table.read(DayRange(FIRST, THIRD)), "id"
    ) == [1]


def test_partially_written_batch_is_not_visible_until_retried(table, rows):
    with inject_partition_write_failure(SECOND):
        table.append(rows((9, FIRST), (9, SECOND)), "one")
    assert not table.batches() and not table.days() and values(table.read()) == []
    assert table.unfinished_days() == {FIRST, SECOND} and not table.superseded()

    table.append(rows((1, FIRST), (2, SECOND)), "one")
    assert (
        values(table.read(), "id")
        == values(table.read_batches(["one"]), "id")
        == [1, 2]
    )
    assert (
        values(table.read_without("one", {FIRST})) == [] and not table.unfinished_days()
    )
    assert [
        path.endswith("day=2022-10-01/batch=one") for path in table.superseded()
    ] == [True]


def test_only_one_concurrent_write_of_same_batch_succeeds(table, rows):
    with pytest.raises(FileExistsError, match="another job"):
        table.append(
            rows((1, FIRST)), "one", lambda: table.append(rows((2, FIRST)), "one")
        )
    assert values(table.read(), "id") == [2]


def test_task_retries_do_not_drop_or_duplicate_rows(table, rows):
    table.append(fail_first_task_attempt(rows((1, FIRST), (2, SECOND))), "one")
    assert values(table.read(), "id") == [1, 2]


def test_large_partition_is_written_by_multiple_tasks(spark, table, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    table.append(
        spark.range(40_000, numPartitions=8).withColumn("time", lit(FIRST)), "one"
    )
    assert len(table.read().inputFiles()) >= 4 and table.read().count() == 40_000


@pytest.mark.parametrize("batch", ["", "..", "a/b", "a=b", "*"])
def test_append_rejects_path_unsafe_batch_names(table, rows, batch):
    with pytest.raises(ValueError, match="not a plain batch name"):
        table.append(rows(), batch)


def test_create_rejects_existing_table_with_different_layout(spark, table):
    table.create()
    table.create()
    with pytest.raises(ValueError, match="another layout"):
        Table(spark, table.path, table.schema).create()


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    versioned, rows
):
    versioned.replace(rows((1, FIRST), (2, SECOND), (3, THIRD)))
    snapshot_df = versioned.read()
    versioned.replace(rows((20, SECOND)), days={THIRD})
    versioned.replace(rows())
    assert values(versioned.read(), "id", "version") == [(1, 1), (20, 2)]
    assert (versioned.version(), versioned.days()) == (2, {FIRST, SECOND})
    assert values(snapshot_df, "id") == [1, 2, 3]


def test_only_directories_without_current_rows_are_superseded(versioned, folder, rows):
    for days in ([FIRST, SECOND], [SECOND], [SECOND]):
        versioned.replace(rows(*[(1, day) for day in days]))
    paths = [Path(path.removeprefix("file:")) for path in versioned.superseded()]
    assert paths == [
        folder / "version=000000001/day=2022-10-02",
        folder / "version=000000002",
    ]


def test_upsert_rewrites_only_affected_partitions(versioned, rows):
    versioned.upsert(rows((1, FIRST), (2, SECOND), (None, SECOND)), ["id", "time"])
    versioned.upsert(rows((3, SECOND), (None, SECOND)), ["id", "time"])
    assert values(versioned.read(), "id", "version") == [
        (None, 2),
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_change_table_appends_without_reading_and_compacts_periodically(
    spark, folder, rows
):
    def get_latest_records(changes_df):
        merged_row_counts.append(changes_df.count())
        return changes_df.groupBy("id").agg(F.max("time").alias("time"))

    merged_row_counts = []
    table = ChangeTable(
        Table(spark, str(folder), StructType.fromDDL(SCHEMA)), get_latest_records
    )
    for day in range(1, 10):
        table.append(rows((day % 2, date(2022, 10, day))), f"day{day}")
    assert merged_row_counts == [8] and len(table.changes.folders()) == 2
    assert values(table.read()) == [
        (0, "2022-10-08 00:00:00"),
        (1, "2022-10-09 00:00:00"),
    ]

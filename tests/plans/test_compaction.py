from datetime import date

import pyarrow.parquet as pq
import pytest

from paytally.operators.days import DayRange
from paytally.plans import compaction
from paytally.plans.compaction import compact, summarize_files_by_day
from paytally.schemas import DELIVERY_SCHEMA
from tests.support.failures import (
    inject_failure_before_commit,
    inject_partition_write_failure,
)
from tests.support.records import payment, uuid
from tests.support.results import values

FIRST = date(2022, 10, 1)
SECOND = date(2022, 10, 2)


@pytest.fixture
def table(make, warehouse):
    """Return a table with two files each in the FIRST and null partitions, and one in SECOND."""
    rows = [payment(operation_id=uuid(2)), payment(), payment(transaction_dt=None)]
    warehouse.transactions.append(make.transactions(*rows), "one")
    rows.append(payment(transaction_dt=str(SECOND)))
    warehouse.transactions.append(make.transactions(*rows), "two")
    return warehouse.transactions


def contents(table):
    return values(table.read(), *DELIVERY_SCHEMA.names)


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(table):
    original_rows = contents(table)
    assert compact(table, days=DayRange(FIRST, SECOND)) == {FIRST}
    assert [compact(table), compact(table)] == [{None}, set()]
    assert contents(table) == original_rows and len(table.superseded()) == 4
    (file,) = table.read({FIRST}).inputFiles()
    ids = pq.ParquetFile(file.removeprefix("file:")).read()["operation_id"].to_pylist()
    assert ids == [uuid(1), uuid(1), uuid(2), uuid(2)]


def test_compaction_splits_large_partition_by_target_file_size(make, table):
    table.append(
        make.transactions(*[payment(operation_id=uuid(n)) for n in range(50)]), "three"
    )
    partition_bytes = (
        summarize_files_by_day(table, table.folders({FIRST})).first().bytes
    )
    compact(table, target_bytes=partition_bytes // 2 + 1)
    assert len(table.read({FIRST}).inputFiles()) == 2


def test_compaction_does_not_affect_appends_or_streaming_reads(make, table, runner):
    compact(table)
    for batch in ("one", "three"):
        table.append(make.transactions(payment()), batch)
    assert compact(table) == {FIRST}
    streamed_rows = []
    runner.run(
        table.stream(),
        lambda df, _: streamed_rows.extend(values(df, *DELIVERY_SCHEMA.names)),
    )
    assert streamed_rows == contents(table) and len(streamed_rows) == 8
    assert table.batches() == {"one", "two", "three"}


def test_compaction_leaves_table_unchanged_on_failure_or_row_loss(table, monkeypatch):
    original_rows = contents(table)
    original_repartition = compaction._dealt
    for injected_failure in (
        inject_partition_write_failure(FIRST),
        inject_failure_before_commit(),
    ):
        with injected_failure:
            compact(table)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="differ"):
        patch.setattr(
            compaction, "_dealt", lambda *args: original_repartition(*args).limit(5)
        )
        compact(table)
    assert contents(table) == original_rows and not table.unfinished_days()
    assert compact(table) == {FIRST, None} and contents(table) == original_rows

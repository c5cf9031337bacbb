import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from paytally.llm.queries import warc_round_trip
from paytally.llm.web.warc import read_warc, write_warc
from paytally.llm.web.warc_records import Archive, CorruptArchiveError, compress_record
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, generate_text, utf8
from tests.support.failures import fail_first_task_attempt


def make_resource_record(block, compression_level=6):
    return compress_record({"WARC-Type": "resource"}, block, compression_level)


def read_blocks_by_range(archive, split_bytes):
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in Archive(pa.BufferReader(archive), "test").records(
            start, min(start + split_bytes, len(archive))
        )
    ]


def test_pages_round_trip_as_response_and_revisit_records(spark, tables, mixed_rows):
    tables.pages(mixed_rows)
    first_id_by_payload = {}
    for page_id, payload in sorted(
        (i, utf8(html)) for i, html in mixed_rows if i is not None
    ):
        first_id_by_payload.setdefault(payload, page_id)
    expected = Counter()
    for page_id, html in mixed_rows:
        first_id = first_id_by_payload.get(payload := utf8(html))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id, len(payload), digest, *type_and_reference] += 1
    assert collect_row_counts(warc_round_trip(spark, tables.folder)) == expected


def test_archives_are_standard_gzip_and_readable_in_small_splits(
    spark, tables, tmp_path
):
    pages = tables.pages(
        [(*row, "http://example.org/a b\r\nWARC-Type: x") for row in EDGE_CASE_ROWS]
    )
    write_warc(
        pages, output_dir := str(tmp_path / "web [archive]"), min_revisit_bytes=1
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(output_dir).glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(EDGE_CASE_ROWS)

    records = read_warc(spark, output_dir, split_bytes=1_000).collect()
    assert {record.url for record in records} == {
        "http://example.org/a%20b%0D%0AWARC-Type:%20x"
    }
    (revisit,) = [record for record in records if record.record_type == "revisit"]
    assert (revisit.page_id, revisit.refers_to) == (None, 10_005)
    payloads = {record.record_id: record.payload for record in records}
    actual = [
        (r.page_id, payloads[r.fields.get("warc-refers-to", r.record_id)])
        for r in records
    ]
    assert Counter(actual) == Counter(
        (page_id, utf8(html)) for page_id, html in EDGE_CASE_ROWS
    )


def test_task_retry_writes_each_record_exactly_once(spark, tables, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    pages = tables.pages(
        [(page_id, generate_text(page_id, 20)) for page_id in range(40)]
    )
    flaky_pages = fail_first_task_attempt(
        pages.select("page_id", "url", "html").repartition(2)
    )
    write_warc(flaky_pages, output_dir := str(tmp_path / "archives"))
    assert sorted(
        row.page_id for row in read_warc(spark, output_dir).collect()
    ) == list(range(40))


@pytest.mark.parametrize("size", [1, 2, 3, 50, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(size):
    blocks = [generate_text(seed, seed).encode() for seed in range(8)] + [
        b"\x1f\x8b\x08" * 5
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_resource_record(block, 0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [997, 30_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(size):
    nested_archive = b"".join(
        make_resource_record(Random(seed).randbytes(3_000)) for seed in range(60)
    )
    blocks = [
        b"first",
        nested_archive,
        gzip.compress(b"no record"),
        nested_archive[:9_000],
        make_resource_record(b"last"),
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_resource_record(block, 0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [5_000, 10**6])
def test_corrupt_archive_raises(size):
    archive = b"".join(
        make_resource_record(Random(seed).randbytes(3_000)) for seed in range(60)
    )
    # Synthetic corruption: a truncated archive, an extra leading byte and a missing byte.
    for corrupt_archive in (
        archive[:-1],
        b"x" + archive,
        archive[:100_000] + archive[100_001:],
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(corrupt_archive, size)

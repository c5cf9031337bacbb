"""Write pages to WARC archives and read archives of any size in parallel.

A ``.warc.gz`` file has no index but is still splittable: each task takes a byte range, finds the
first record boundary in it, and reads the records that start within that range.
"""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    length,
    lit,
    sequence,
    sha1,
    unhex,
)

from paytally.llm.support.files import create_output_folder, open_input_file, published
from paytally.llm.support.tables import scratch
from paytally.llm.support.tasks import (
    SLICE_BYTES,
    ColumnBatch,
    map_batches,
    iter_slices,
    utf8_bytes,
)
from paytally.llm.web.warc_records import Archive, Record, base32_sha1, compress_record
from paytally.operators.joins import join_lookup, get_shuffle_partitions
from paytally.storage.folders import escape_glob

SPLIT_BYTES = 4 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"

_RECORD_SCHEMA = """file string, offset long, record_type string, record_id string, url string,
    page_id long, refers_to long, payload binary, payload_bytes long, payload_digest string,
    fields map<string, string>"""


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and one file per task.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the lowest ID is written as a response and
    the others as revisits that refer to it. Null IDs sort last, and rows tied for the lowest ID are
    all responses. IDs are stored in ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``. Spaces and
    control characters in URLs are percent-encoded, and a missing URL becomes ``about:invalid``.
    An empty DataFrame produces no archive, and extra columns are ignored.

    ``path`` must be new or empty; a ``_SUCCESS`` marker is written on completion. Records are
    timestamped with ``fetched_at``, which defaults to the current time.
    """
    folder = create_output_folder(pages.sparkSession, path)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", unhex(sha1("payload")))
    duplicate_digests = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    with scratch(pages.sparkSession) as materialize:
        records = join_lookup(
            payloads, materialize(duplicate_digests.drop("copies")), ["digest"], "left"
        )
        written_files = map_batches(
            records, partial(_write_archive, folder.url, date), "file string"
        )
        written_files.write.format("noop").mode("overwrite").save()
    folder.write_text("_SUCCESS", "")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files at or under ``path``, returning one row per record of any type.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``url``, ``page_id``,
    ``refers_to``, ``payload``, ``payload_bytes``, ``payload_digest`` and all header ``fields``. The
    digest is unprefixed base32 SHA-1. Size and digest are computed from the stored payload; a
    revisit has a null payload and reports the original's size and digest. Missing fields are null.
    A folder without archives yields no rows, and a corrupt archive raises ``CorruptArchiveError``.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    # Only paths and sizes are selected, so this scan does not open any files.
    files = reader.load(escape_glob(path)).filter(col("length") > 0)
    start_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.select(
        "_metadata.file_path", "length", explode(start_offsets).alias("start")
    )
    splits = splits.withColumn("stop", least(col("start") + split_bytes, "length"))
    partitioned_splits = splits.repartition(
        get_shuffle_partitions(spark), "file_path", "start"
    )
    return map_batches(partitioned_splits, _read_ranges, _RECORD_SCHEMA)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}#{page_id}')}>"


def _build_page_record(page: dict, date: str) -> bytes:
    digest = f"sha1:{base64.b32encode(page['digest']).decode()}"
    url = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        page["url"] or _PLACEHOLDER_URL,
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if page["first_id"] in (None, page["page_id"]):
        return compress_record(fields, http_header + page["payload"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["first_id"], digest),
        "WARC-Refers-To-Page-ID": page["first_id"],
    }
    return compress_record(fields, http_header)


def _write_archive(
    folder_url: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    chunks = (
        batch[rows] for batch in batches for rows in iter_slices(batch["payload"])
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_page := next(pages, None)) is None:
        return
    # Retries are idempotent: each attempt at a partition writes the same records to the same file.
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    with published(folder_url, file_name) as file:
        for page in chain([first_page], pages):
            file.write(_build_page_record(page, date))
    yield {"file": [file_name]}


def _parse_long(text: str | None) -> int | None:
    is_number = text and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_number and -(1 << 63) <= int(text) < 1 << 63 else None


def _record_to_row(file_url: str, record: Record) -> dict:
    fields, (http_fields, payload) = record.fields, record.http
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_long(http_fields.get("content-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), base32_sha1(payload)
    return {
        "file": file_url,
        "offset": record.offset,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("warc-page-id")),
        "refers_to": _parse_long(fields.get("warc-refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "fields": list(fields.items()),
    }


def _rows_to_columns(rows: list[dict]) -> ColumnBatch:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_url = split["file_path"]
        with open_input_file(file_url) as file:
            for record in Archive(file, file_url).records(
                split["start"], split["stop"]
            ):
                rows.append(_record_to_row(file_url, record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= SLICE_BYTES:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield _rows_to_columns(rows)

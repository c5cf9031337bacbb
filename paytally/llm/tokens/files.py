"""Store a corpus as one token id stream, in rANS-compressed files that can be decoded in parallel.

Directory layout:

    frequencies.bin       frequency table shared by all blocks, computed over every token
    tokens-<start>.rans   concatenated blocks of whole documents; file names sort in stream order
    index/                Parquet index with one row per block: its location and its documents

The index is committed last, so its presence marks the output as complete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, explode, xxhash64

from paytally.llm.support.files import create_output_folder, open_input_file, published
from paytally.llm.support.tables import scratch
from paytally.llm.support.tasks import (
    ColumnBatch,
    map_batches,
    lengths_to_offsets,
    iter_slices,
    column_type_ddl,
    utf8_bytes,
)
from paytally.llm.tokens.rans import FrequencyTable, decode_block, encode_block, packed
from paytally.llm.tokens.tokenizer import broadcast_tokenizer, encoder_of
from paytally.operators.joins import get_shuffle_partitions
from paytally.storage.folders import Folder, escape_glob

BLOCK_TEXT_BYTES = 8 << 20

_FREQUENCY_TABLE_FILE = "frequencies.bin"
_INDEX_DIR = "index"


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null ``doc_id`` values sort last. Rows with a
    duplicate ``doc_id`` are all written, ordered by text hash. Each block covers roughly
    ``block_text_bytes`` of text; longer documents are not split. Empty input produces an empty
    index. Other columns are ignored. ``path`` must be new or empty.
    """
    spark = documents.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    id_count = (
        max(end_id, *encoder_of(definition.value).tokenizer.get_vocab().values()) + 1
    )
    folder = create_output_folder(spark, path)
    doc_fields = (
        f"doc_ids array<{column_type_ddl(documents, 'doc_id')}>, lengths array<long>"
    )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts_df = documents.select("doc_id", utf8_bytes().alias("text"))
    tokenized_df = map_batches(
        texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        partial(_tokenize, definition, end_id, id_count, block_text_bytes),
        f"part int, start long, stop long, {doc_fields}, ids binary, counts map<int, long>",
    )
    with scratch(spark) as materialize:
        blocks_df = materialize(tokenized_df)
        table = _build_frequency_table(blocks_df, id_count)
        folder.write_bytes(_FREQUENCY_TABLE_FILE, table.to_bytes())
        shared = spark.sparkContext.broadcast((table, _partition_offsets(blocks_df)))
        index_df = map_batches(
            blocks_df.drop("counts"),
            partial(_write_blocks, shared, folder.url),
            f"file string, offset long, size long, start long, stop long, {doc_fields}",
        )
        with folder.draft() as staging_dir:
            index_df.write.parquet(folder.path_of(staging_dir))
            folder.rename(staging_dir, _INDEX_DIR)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start`` and ``ids``, including the end id.

    The ids are packed as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``. A
    corrupt block fails the read with ``CorruptBlockError``.
    """
    folder = Folder(spark, path)
    index_df = _read_index(spark, folder)
    doc_id_field = (
        f"doc_id {index_df.schema['doc_ids'].dataType.elementType.simpleString()}"
    )
    read_task = partial(
        _read_documents, _load_frequency_table(spark, folder), folder.url
    )
    return map_batches(index_df, read_task, f"{doc_id_field}, start long, ids binary")


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per block.

    Only blocks that overlap the range are read, and decoding begins at the nearest checkpoint.
    """
    folder = Folder(spark, path)
    index_df = _read_index(spark, folder).filter(
        (col("stop") > start) & (col("start") < stop)
    )
    read_task = partial(
        _read_range, _load_frequency_table(spark, folder), folder.url, start, stop
    )
    return map_batches(
        index_df.drop("doc_ids", "lengths"), read_task, "start long, ids binary"
    )


def _tokenize(
    definition: Broadcast[str],
    end_id: int,
    id_count: int,
    block_text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Tokenize documents into uncompressed blocks with partition-relative offsets."""
    encoder, start = encoder_of(definition.value), 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], block_text_bytes):
            encoded = encoder.encode(batch["text"][row_slice].to_pylist())
            lengths = encoded.value_lengths().to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
            counts = np.bincount(ids)
            distinct_ids = np.flatnonzero(counts)
            yield {
                "part": [TaskContext.get().partitionId()],
                "start": [start],
                "stop": [start + len(ids)],
                "doc_ids": [batch["doc_id"][row_slice].to_pylist()],
                "lengths": [(lengths + 1).tolist()],
                "ids": [ids.astype(np.min_scalar_type(id_count)).tobytes()],
                "counts": [
                    list(zip(distinct_ids.tolist(), counts[distinct_ids].tolist()))
                ],
            }
            start += len(ids)


def _build_frequency_table(blocks_df: DataFrame, id_count: int) -> FrequencyTable:
    # Collects at most one row per vocabulary id to the driver.
    totals = (
        blocks_df.select(explode("counts")).groupBy("key").agg(F.sum("value")).toArrow()
    )
    counts = np.zeros(id_count, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return FrequencyTable.from_counts(counts)


def _partition_offsets(blocks_df: DataFrame) -> dict[int, int]:
    # Collects one row per partition to the driver.
    sizes = dict(sorted(blocks_df.groupBy("part").agg(F.max("stop")).collect()))
    return dict(zip(sizes, lengths_to_offsets(list(sizes.values())).tolist()))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _assign_block_positions(
    blocks: Iterator[dict], partition_offsets: dict[int, int]
) -> Iterator[dict]:
    """Assign each block its global stream offsets and file name; contiguous blocks share a file."""
    file_name = stop = None
    for block in blocks:
        base_offset = partition_offsets[block.pop("part")]
        if (start := block["start"] + base_offset) != stop:
            file_name = f"tokens-{start:018d}.rans"
        stop = block["stop"] + base_offset
        yield block | {"file": file_name, "start": start, "stop": stop}


def _write_blocks(
    shared: Broadcast[tuple[FrequencyTable, dict[int, int]]],
    folder_url: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    table, partition_offsets = shared.value
    id_dtype = np.min_scalar_type(len(table.frequencies))
    for file_name, blocks in groupby(
        _assign_block_positions(_rows(batches), partition_offsets), itemgetter("file")
    ):
        with published(folder_url, file_name) as file:
            for block in blocks:
                encoded = encode_block(np.frombuffer(block.pop("ids"), id_dtype), table)
                entry = block | {"offset": file.tell(), "size": len(encoded)}
                file.write(encoded)
                yield {column: [value] for column, value in entry.items()}


def _read_index(spark: SparkSession, folder: Folder) -> DataFrame:
    index_df = spark.read.parquet(escape_glob(folder.path_of(_INDEX_DIR)))
    # Each row represents megabytes of work, so the index size should not determine parallelism.
    return index_df.repartition(get_shuffle_partitions(spark), "start")


def _load_frequency_table(
    spark: SparkSession, folder: Folder
) -> Broadcast[FrequencyTable]:
    return spark.sparkContext.broadcast(
        FrequencyTable.from_bytes(folder.read_bytes(_FREQUENCY_TABLE_FILE))
    )


def _read_block(folder_url: str, entry: dict) -> bytes:
    with open_input_file(f"{folder_url}/{entry['file']}") as file:
        return file.read_at(entry["size"], entry["offset"])


def _read_documents(
    table: Broadcast[FrequencyTable], folder_url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for entry in _rows(batches):
        offsets = lengths_to_offsets(entry["lengths"])
        ids = decode_block(_read_block(folder_url, entry), table.value)
        yield {
            "doc_id": entry["doc_ids"],
            "start": entry["start"] + offsets[:-1],
            "ids": [packed(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])],
        }


def _read_range(
    table: Broadcast[FrequencyTable],
    folder_url: str,
    start: int,
    stop: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for entry in _rows(batches):
        read_start = max(start, entry["start"])
        block_start = entry["start"]
        ids = decode_block(
            _read_block(folder_url, entry),
            table.value,
            read_start - block_start,
            stop - block_start,
        )
        yield {"start": [read_start], "ids": [packed(ids)]}

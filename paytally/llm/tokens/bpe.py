"""BPE encoding via a lookup table of distinct words, and decoding via a table of token pieces.

A corpus has far fewer distinct words than word occurrences, so each word is encoded once and its
token ids are joined back by position. Word frequencies are highly skewed, so the join is split in
two. The most frequent words (the head) are broadcast and joined map-side. Only occurrences of the
remaining words (the tail) go through a shuffle join; their ids then fill the unmatched positions.

Both broadcast joins (head words and token pieces) run on the flattened arrays of an Arrow batch.
Exploding to one Spark row per word and token would cost ten times as much, mostly in regrouping.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    flatten,
    floor,
    log2,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from paytally.llm.support.tables import document_key, scratch
from paytally.llm.support.tasks import (
    ColumnBatch,
    array_udf,
    iter_list_views,
    map_batches,
    lengths_to_offsets,
    iter_slices,
    column_type_ddl,
    utf8_bytes,
)
from paytally.llm.support.words import Splitter, Words
from paytally.llm.tokens.rans import packed
from paytally.llm.tokens.tokenizer import (
    broadcast_tokenizer,
    default_tokenizer,
    encoder_of,
)
from paytally.storage.shared import checkpoint_reliably

# Maximum number of short words in the head, and also the byte budget for its long words. This
# bounds the broadcast size.
HEAD_WORDS = 600_000
_SHORT_WORD_BYTES = 32

# Sentinel rank for tail words; head ranks start at 1.
_TAIL_RANK = 0

_TEXT_BATCH_BYTES = 4 << 20
_RANK_BATCH_SIZE = 1 << 20
_ID_BATCH_SIZE = 1 << 20


def encode(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, identical to tokenizing its full text.

    No special tokens, truncation or padding are applied. Null, empty or blank text produces no ids.
    Rows with a null or duplicate ``doc_id`` each get their own result, empty input returns no rows,
    and other columns are ignored. ``head_words`` affects only the query plan, not the result. The
    tokenizer may drop whitespace or encode it, as byte-level tokenizers do. Raises ``ValueError``
    if its tokens can span word boundaries.
    """
    prepared_df, encode_task = _prepare_encoding(documents, tokenizer_path, head_words)
    return map_batches(
        prepared_df,
        encode_task,
        f"doc_id {column_type_ddl(documents, 'doc_id')}, ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, keeping special tokens.

    Null or empty ``ids`` decode to an empty string, and out-of-vocabulary ids are skipped. Other
    columns pass through, but an existing ``text`` column is replaced.
    """
    spark = encoded_df.sparkSession
    decode_udf = array_udf(spark, _make_decode_task(spark, tokenizer_path), "string")
    return encoded_df.withColumn("text", decode_udf(col("ids").cast("array<int>")))


def round_trip(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """Run ``encode`` then ``decode``, using one Python worker per task instead of two.

    Returns ``doc_id``, ``ids``, ``packed_ids`` (the ids as little-endian unsigned 32-bit integers)
    and the ``decoded`` text.
    """
    prepared_df, encode_task = _prepare_encoding(documents, tokenizer_path, head_words)
    decode_task = _make_decode_task(documents.sparkSession, tokenizer_path)

    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for columns in encode_task(batches):
            packed_ids = list(map(packed, iter_list_views(columns["ids"])))
            yield columns | {
                "packed_ids": packed_ids,
                "decoded": list(decode_task(columns["ids"])),
            }

    result_fields = "ids array<int>, packed_ids binary, decoded string"
    return map_batches(
        prepared_df,
        encode_and_decode,
        f"doc_id {column_type_ddl(documents, 'doc_id')}, {result_fields}",
    )


def _prepare_encoding(
    documents: DataFrame, tokenizer_path: str | None, head_words: int
) -> tuple[DataFrame, Callable[..., Iterator[ColumnBatch]]]:
    """Return per-document head ranks and tail ids, plus the task that assembles the token ids."""
    spark = documents.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    if (split := encoder_of(definition.value).split) is None:
        raise ValueError(
            "this tokenizer reads across spaces, so words cannot be encoded apart"
        )

    texts_df = documents.select(
        document_key().alias("document"), utf8_bytes().alias("text")
    )
    key_type = column_type_ddl(texts_df, "document")
    broadcast = spark.sparkContext.broadcast
    with scratch(spark) as materialize:
        words_df = materialize(_build_word_table(texts_df, split, definition))
        in_head = _head_word_condition(words_df, head_words)
        head_table = (
            words_df.filter(in_head).toArrow().sort_by([("count", "descending")])
        )
        head = broadcast(head_table["word"].combine_chunks().cast(pa.large_binary()))
        schema = f"document {key_type}, position int, word binary"
        tail_words_df = map_batches(
            texts_df, partial(_extract_tail_words, split, head), schema
        )
        tail_df = tail_words_df.join(words_df.filter(~in_head), "word").select(
            "document", "position", "ids"
        )
        grouped_tail_df = checkpoint_reliably(
            _group_tail_by_document(materialize(tail_df))
        )

    schema = f"document {key_type}, ranks binary"
    ranks_df = map_batches(texts_df, partial(_pack_ranks, split, head), schema)
    joined_df = ranks_df.join(grouped_tail_df.hint("merge"), "document", "left")
    prepared_df = joined_df.select("document.doc_id", "ranks", "sizes", "ids")
    return prepared_df, partial(
        _assemble_token_ids, broadcast(head_table["ids"].combine_chunks())
    )


def _make_decode_task(
    spark: SparkSession, tokenizer_path: str | None
) -> Callable[..., Iterator[str]]:
    """Build a task that decodes token id lists to text using the broadcast vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_path or default_tokenizer())
    vocabulary = tokenizer.get_vocab()
    ids = pa.array(vocabulary.values(), pa.int32())
    pieces = spark.sparkContext.broadcast(
        pa.record_batch({"id": ids, "piece": list(vocabulary)})
    )
    return partial(_decode_token_ids, pieces, tokenizer.decoder)


def _iter_word_batches(
    split: Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.StructArray, Words]]:
    """Yield document keys and their words, batched by text size."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _TEXT_BATCH_BYTES):
            yield batch["document"][row_slice], split(
                batch["text"][row_slice].to_pylist()
            )


def _count_words(
    split: Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for _, words in _iter_word_batches(split, batches):
        yield {"word": words.vocabulary, "count": np.bincount(words.codes)}


def _build_word_table(
    texts_df: DataFrame, split: Splitter, definition: Broadcast[str]
) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and token ``ids``."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        encoder = encoder_of(definition.value)
        for batch in batches:
            ids = encoder.encode_words(batch["word"].to_pylist())
            yield {"word": batch["word"], "count": batch["count"], "ids": ids}

    partial_counts_df = map_batches(
        texts_df, partial(_count_words, split), "word binary, count long"
    )
    counts_df = partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    return map_batches(
        counts_df, encode_words, "word binary, count long, ids array<int>"
    )


def _head_word_condition(words_df: DataFrame, head_words: int) -> Column:
    """Build a predicate matching the most frequent short words and the most frequent long words.

    Long words, such as URLs and dashed separator lines, have a separate budget. This keeps hot long
    words out of the shuffle and stops very large ones from displacing short words.
    """
    word_bytes = octet_length("word")
    is_short = word_bytes <= _SHORT_WORD_BYTES
    # Eight buckets per doubling of the count, so at most about a thousand rows are collected.
    bucket = floor(8 * log2("count"))
    bucket_costs_df = words_df.groupBy(is_short, bucket).agg(
        F.sum(when(is_short, 1).otherwise(word_bytes))
    )
    budget = {True: head_words, False: head_words}
    min_bucket = {True: 0, False: 0}
    for short, bucket_id, cost in sorted(bucket_costs_df.collect(), reverse=True):
        budget[short] -= cost
        if budget[short] < 0:
            min_bucket[short] = max(min_bucket[short], bucket_id + 1)
    return bucket >= when(is_short, min_bucket[True]).otherwise(min_bucket[False])


def _group_tail_by_document(tail_df: DataFrame) -> DataFrame:
    """Aggregate each document's tail words into ordered ``ids`` and per-word ``sizes``."""
    # Deduplicate with collect_set, because rows with the same id and text share a key.
    word = struct("position", size("ids").alias("size"), "ids")
    # Spark sorts for this aggregation, which is much faster on a leading numeric key than a struct.
    grouped = tail_df.groupBy("document.text_hash", "document")
    words_df = grouped.agg(sort_array(collect_set(word)).alias("words"))
    return words_df.select(
        "document", col("words.size").alias("sizes"), flatten("words.ids").alias("ids")
    )


def _iter_ranked_batches(
    split: Splitter, head: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.StructArray, Words, np.ndarray]]:
    """Yield the batches from ``_iter_word_batches`` along with each word's rank in the head."""
    for doc_keys, words in _iter_word_batches(split, batches):
        vocab_indices = pc.index_in(head, value_set=words.vocabulary)
        ranks = np.full(len(words.vocabulary), _TAIL_RANK, np.int32)
        ranks[vocab_indices.drop_null().to_numpy()] = (
            pc.indices_nonzero(vocab_indices.is_valid()).to_numpy() + 1
        )
        yield doc_keys, words, ranks[words.codes]


def _extract_tail_words(
    split: Splitter, head: Broadcast[pa.Array], batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for doc_keys, words, ranks in _iter_ranked_batches(split, head.value, batches):
        tail_indices = np.flatnonzero(ranks == _TAIL_RANK)
        doc_indices = np.searchsorted(words.bounds, tail_indices, side="right") - 1
        yield {
            "document": doc_keys.take(doc_indices),
            "position": tail_indices - words.bounds[doc_indices],
            "word": words.vocabulary.take(words.codes[tail_indices]),
        }


def _pack_ranks(
    split: Splitter, head: Broadcast[pa.Array], batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield each document's word ranks as compressed byte planes, ready for its only shuffle."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for doc_keys, words, ranks in _iter_ranked_batches(split, head.value, batches):
        planes = (
            doc_ranks.view(np.uint8).reshape(-1, 4).T.tobytes()
            for doc_ranks in words.by_text(ranks)
        )
        yield {
            "document": doc_keys,
            "ranks": [compress(doc_planes) for doc_planes in planes],
        }


def _assemble_token_ids(
    head: Broadcast[pa.Array], batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Assemble each document's ids, looking up head words by rank and taking tail words in order."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["ranks"], _RANK_BATCH_SIZE)
    )
    for chunk in chunks:
        rank_buffers = map(decompress, chunk["ranks"].to_pylist())
        planes = [
            np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in rank_buffers
        ]
        ranks = np.stack(np.hstack(planes), axis=1).view(np.int32).ravel()

        sizes = chunk["sizes"].flatten().to_numpy()
        tail = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), chunk["ids"].flatten(), head.value.type
        )
        indices = ranks - 1
        indices[ranks == _TAIL_RANK] = len(head.value) + np.arange(len(tail))
        ids = pa.concat_arrays([head.value, tail]).take(indices)
        offsets = ids.offsets.take(
            lengths_to_offsets([doc_planes.shape[1] for doc_planes in planes])
        )
        yield {
            "doc_id": chunk["doc_id"],
            "ids": pa.ListArray.from_arrays(offsets, ids.values),
        }


def _decode_token_ids(
    pieces: Broadcast[pa.RecordBatch], decoder: Decoder | None, ids: pa.ListArray
) -> Iterator[str]:
    for chunk in (ids[row_slice] for row_slice in iter_slices(ids, _ID_BATCH_SIZE)):
        piece_indices = pc.index_in(chunk.flatten(), value_set=pieces.value["id"])
        offsets = lengths_to_offsets(chunk.value_lengths().fill_null(0).to_numpy())
        if piece_indices.null_count:
            offsets = lengths_to_offsets(
                piece_indices.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        doc_pieces = pa.ListArray.from_arrays(
            offsets, pieces.value["piece"].take(piece_indices.drop_null())
        )
        if decoder is None:
            yield from pc.binary_join(doc_pieces, " ").to_pylist()
        else:
            yield from map(decoder.decode, doc_pieces.to_pylist())

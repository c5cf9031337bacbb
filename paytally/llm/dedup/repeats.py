"""Exact substring deduplication by merging the Burrows-Wheeler transforms (BWTs) of shards.

Sorting all suffixes of a corpus globally would take several times its size at every step. However,
two suffixes only need comparing if their first ``window`` bytes may be equal, so the merge is split
into many small merge groups without missing any repeats:

1. Fingerprint each window (``anchors``). A window with a unique fingerprint cannot be a repeat.
2. Extract the remaining windows as pieces, each window in exactly one, and assign a route: a
   partition key that depends only on their bytes. Oversized routes are re-split with longer anchors
   until they fit. Identical pieces are deduplicated and counted; in periodic text they share a row.
3. Bin-pack routes into merge groups and hash each group's pieces into shards. One stage computes
   each shard's BWT. The next merges the transforms and extracts the repeated intervals (``bwt``).
4. Join the repeated windows back to the source offsets of their pieces.

Fingerprints only determine which suffixes are compared. Every removal is verified by a merge.

The same merges can find repeats that are shorter than a window but reach a word count. Positions
are then routed by prefix (``openings``): the window truncated at that word count. Equal windows
have equal prefixes, so both kinds of match share pieces until a route has to be re-split.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    first,
    floor,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from paytally.llm.dedup import bwt
from paytally.llm.dedup.anchors import CHUNK_BYTES, Anchors, PrefixAnchors, WordBounds
from paytally.llm.support.spans import (
    SPANS_SCHEMA,
    Span,
    merged,
    split_around_spans,
    find_true_runs,
)
from paytally.llm.support.tables import SaveFn, document_key, scratch, temp_column_name
from paytally.llm.support.tasks import (
    SLICE_BYTES,
    ColumnBatch,
    map_batches,
    map_groups,
    lengths_to_offsets,
    iter_slices,
    text_udf,
    column_type_ddl,
    utf8_bytes,
)
from paytally.operators.joins import join_lookup, get_shuffle_partitions
from paytally.storage.shared import checkpoint_reliably

# Each re-split divides the number of candidate anchors per window by this factor.
_NARROWING = 8

# Packing is hash-based, so large routes could collide and cause skew. Routes above this fraction of
# merge_bytes get their own merge group.
_PACKED_SHARE = 1 / 8

_SHARD = """merge long, transform binary,
    pieces array<struct<piece: binary, size: int, windows: int, openings: int, copies: long>>"""


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for repeat detection. Only ``window`` and ``words`` affect results.

    Attributes:
        window: minimum length in bytes of a repeated substring to remove.
        merge_bytes: average text size of a merge group of small routes. A large route is merged
            alone and is at most twice this size. A task needs about 150 bytes of memory per byte.
        shards: number of transforms combined in each merge.
        words: if set, also match shorter substrings with this many words. Words are delimited by
            ASCII whitespace, and a partial word at either end of a substring counts.
    """

    window: int = 400
    merge_bytes: int = 400_000
    shards: int = 4
    words: int | None = None

    def __post_init__(self) -> None:
        if self.words is not None and self.words < 2:
            raise ValueError(f"a passage has at least 2 words, not {self.words}")

    def anchor_choices(self) -> list[int]:
        """Return the candidate anchor count for each split level, down to 1 (the whole window)."""
        choices = [max(1, self.window * 2 // 3)]
        while choices[-1] > 1:
            choices.append(max(1, choices[-1] // _NARROWING))
        return choices


def find_repeats(
    documents: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Text is treated as UTF-8, and null as empty. A byte is removed if it lies in a substring of
    ``window`` bytes that also occurs elsewhere, in the same document or another. Overlapping
    occurrences count, and all occurrences are removed. Spans are maximal and sorted. Each row is a
    separate document, even with a null or duplicate id, so two identical rows both lose their text.
    Texts may be any length, empty input returns no rows, and other columns are ignored.

    The last column, ``passages``, holds the maximal spans covered by repeats of ``window`` bytes or
    ``words`` words. Only this column depends on ``words``; it equals ``spans`` if that is unset.
    """
    schema = f"spans {SPANS_SCHEMA}, kept binary, passages {SPANS_SCHEMA}"
    remove_udf = text_udf(documents.sparkSession, _remove_byte_spans, schema)
    spans_df = _with_spans(documents.select("doc_id", "text"), repeats, "spans")
    n_bytes = length(utf8_bytes()).cast("long").alias("n_bytes")
    return spans_df.select(
        "doc_id", n_bytes, remove_udf(utf8_bytes(), "spans").alias("cut")
    ).select("doc_id", "n_bytes", "cut.*")


def remove_repeats(
    documents: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove the passages found by ``find_repeats`` from ``text``, preserving all columns.

    Partially removed characters are dropped entirely. A row is dropped if removal leaves only
    whitespace. Rows without repeats are unchanged, including those with null text.
    """
    return _remove_spans(documents, repeats, lambda _: True)


def remove_long_passages(
    documents: DataFrame, min_words: int = 51, min_bytes: int = RepeatConfig.window
) -> DataFrame:
    """Like ``remove_repeats``, for spans of at least ``min_words`` words or ``min_bytes`` bytes.

    Words are delimited by ASCII whitespace. The search window is small enough that even passages of
    single-byte words are found. Adjacent or overlapping repeats are measured as one span.
    """

    def is_long(passage: bytes) -> bool:
        return len(passage) >= min_bytes or len(passage.split()) >= min_words

    return _remove_spans(
        documents, RepeatConfig(window=min(2 * min_words - 1, min_bytes)), is_long
    )


def _remove_spans(
    documents: DataFrame, repeats: RepeatConfig, goes: Callable[[bytes], bool]
) -> DataFrame:
    spans_col = temp_column_name()
    cleaned_col = temp_column_name()
    has_spans = col(spans_col).isNotNull()
    is_modified = col(cleaned_col).isNotNull()
    remove_udf = text_udf(
        documents.sparkSession, partial(_remove_text_spans, goes), "string"
    )
    return (
        _with_spans(documents, repeats, spans_col)
        .withColumn(
            cleaned_col,
            remove_udf(when(has_spans, utf8_bytes()).otherwise(lit(b"")), spans_col),
        )
        .filter(~is_modified | col(cleaned_col).rlike(r"\S"))
        .withColumn("text", when(is_modified, col(cleaned_col)).otherwise(col("text")))
        .drop(spans_col, cleaned_col)
    )


def _remove_byte_spans(
    texts: Sequence[bytes], spans: Sequence
) -> Iterator[tuple[list[Span], bytes, list[Span]]]:
    for text, doc_spans in zip(texts, spans):
        byte_spans = merged(span for span in doc_spans or () if not span["by_words"])
        yield byte_spans, b"".join(split_around_spans(text, byte_spans)), merged(
            doc_spans
        )


def _remove_text_spans(
    goes: Callable[[bytes], bool], texts: Sequence[bytes], spans: Sequence
) -> Iterator[str | None]:
    """Yield each text without the spans matching the ``goes`` predicate, or None if unchanged."""
    for text, doc_spans in zip(texts, map(merged, spans)):
        to_remove = [
            (start, stop) for start, stop in doc_spans if goes(text[start:stop])
        ]
        yield (
            "".join(
                part.decode(errors="ignore")
                for part in split_around_spans(text, to_remove)
            )
            if to_remove
            else None
        )


def _with_spans(
    documents: DataFrame, repeats: RepeatConfig, output_col: str
) -> DataFrame:
    """Add a column of possibly overlapping repeated spans, null for rows without repeats."""
    join_key = temp_column_name()
    texts = documents.select(
        document_key().alias("document"), utf8_bytes().alias("text")
    )
    with scratch(documents.sparkSession) as save:
        pieces, routes = _route_pieces(
            _find_candidate_pieces(texts, repeats, save), repeats, save
        )
        matches = save(_merge_shards(pieces, routes, repeats))
        piece_offsets = pieces.select("document", "origin", "reach", "piece")
        doc_matches = join_lookup(piece_offsets, matches, ["piece"])
        span = struct(
            (col("origin") + col("start")).alias("start"),
            (col("origin") + col("reach") + col("stop")).alias("stop"),
            "by_words",
        )
        spans = checkpoint_reliably(
            doc_matches.groupBy("document")
            .agg(collect_set(span))
            .toDF(join_key, output_col)
        )
    keyed_df = documents.withColumn(join_key, document_key())
    return keyed_df.join(spans.hint("merge"), join_key, "left").drop(join_key)


def _piece_schema(df: DataFrame) -> str:
    """Return the DDL schema for pieces.

    A row represents identical pieces starting between ``origin`` and ``origin + reach``. Their
    starts are at most the minimum repeat length apart, so a repeat's occurrences across them form
    one span. ``reach`` is 0 for a single piece. Pieces overlap, so each owns only its first
    ``windows`` windows and its first ``openings`` prefixes.
    """
    location_fields = (
        f"document {column_type_ddl(df, 'document')}, origin long, reach long"
    )
    return f"{location_fields}, route long, uses long, windows int, openings int, text binary"


def _find_candidate_pieces(
    texts: DataFrame, repeats: RepeatConfig, save: SaveFn
) -> DataFrame:
    """Return pieces containing the windows whose fingerprint occurs more than once.

    A fingerprint's route is the id of one text chunk that contains it. The fingerprints of a
    duplicated passage mostly map to the same chunk, so the passage stays in one piece.
    """
    key_type = column_type_ddl(texts, "document")
    schema = f"document {key_type}, fingerprint long, start int, stop int, uses int"
    runs = save(map_batches(texts, partial(_compute_fingerprints, repeats), schema))
    chunk_id = xxhash64("document", floor(col("start") / CHUNK_BYTES))
    totals = runs.groupBy("fingerprint").agg(
        F.sum("uses").alias("n"), F.min(chunk_id).alias("route")
    )
    duplicate_runs = join_lookup(
        runs, save(totals.filter(col("n") > 1).drop("n")), ["fingerprint"]
    )
    sorted_runs = sort_array(collect_set(struct("start", "stop", "route")))
    candidates = texts.join(
        duplicate_runs.groupBy("document").agg(sorted_runs.alias("runs")), "document"
    )
    return map_batches(
        candidates, partial(_extract_pieces, repeats), _piece_schema(texts)
    )


def _compute_fingerprints(
    repeats: RepeatConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    anchor_args = repeats.window, repeats.anchor_choices()[0]
    anchors = (
        PrefixAnchors(*anchor_args, repeats.words)
        if repeats.words
        else Anchors(*anchor_args)
    )
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            runs = anchors.runs(batch["text"][row_slice].to_pylist())
            yield {
                "document": batch["document"][row_slice].take(runs.pop("text")),
                **runs,
            }


def _merge_adjacent_runs(runs: Sequence[dict]) -> list[dict]:
    """Merge adjacent runs that share a route and a chunk."""
    merged_runs = [runs[0]]
    for run in runs[1:]:
        last = merged_runs[-1]
        if (
            run["route"] == last["route"]
            and run["start"] == last["stop"]
            and run["start"] % CHUNK_BYTES
        ):
            last["stop"] = run["stop"]
        else:
            merged_runs.append(run)
    return merged_runs


def _extract_pieces(
    repeats: RepeatConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            texts = batch["text"][row_slice].to_pylist()
            runs_by_row = map(
                _merge_adjacent_runs, batch["runs"][row_slice].to_pylist()
            )
            runs = [
                (row, run)
                for row, row_runs in enumerate(runs_by_row)
                for run in row_runs
            ]
            piece_texts = [
                texts[row][run["start"] : run["stop"] + repeats.window - 1]
                for row, run in runs
            ]
            yield {
                "document": batch["document"][row_slice].take([row for row, _ in runs]),
                "origin": [run["start"] for _, run in runs],
                "reach": [0] * len(runs),
                "route": [run["route"] for _, run in runs],
                # Both occurrences of a fingerprint may now be in the same piece.
                "uses": [2] * len(runs),
                "windows": [
                    max(0, len(text) - repeats.window + 1) for text in piece_texts
                ],
                "openings": [
                    run["stop"] - run["start"] if repeats.words else 0
                    for _, run in runs
                ],
                "text": piece_texts,
            }


class _Part(NamedTuple):
    route: int
    text: bytes
    windows: int = 0
    openings: int = 0


# Tuples of (part, start offset within its piece, occurrence count), in text order.
_Splits = Iterator[tuple[_Part, int, int]]


def _iter_anchor_runs(
    anchors: Anchors, text: bytes
) -> Iterator[tuple[int, int, int, int]]:
    runs = anchors.runs([text])
    return zip(
        *[runs[name].tolist() for name in ("fingerprint", "start", "stop", "uses")]
    )


def _split_by_windows(anchors: Anchors, text: bytes) -> _Splits:
    for route, start, stop, occurrences in _iter_anchor_runs(anchors, text):
        yield _Part(
            route, text[start : stop + anchors.window - 1], stop - start
        ), start, occurrences


def _split_by_prefixes(anchors: PrefixAnchors, text: bytes, count: int) -> _Splits:
    """Yield parts for the first ``count`` prefixes.

    Each part extends to the next word, since a repeat may end there.
    """
    bounds = WordBounds(np.frombuffer(text, np.uint8))
    limits = np.minimum(bounds.ends(anchors.window, anchors.words + 1), len(text))
    if anchors.choices > 1:
        for route, start, stop, occurrences in _iter_anchor_runs(anchors, text):
            if start < (stop := min(stop, count)):
                part = _Part(
                    route, text[start : limits[stop - 1]], openings=stop - start
                )
                yield part, start, occurrences
        return
    # A prefix can have any number of continuations, so at the final level each substring gets its
    # own part and route, and is a repeat only if it has exact duplicates. Substrings that start at
    # the last byte of a word are emitted for every possible end offset.
    for start, end in enumerate(
        bounds.ends(anchors.window, anchors.words)[:count].tolist()
    ):
        is_word_end = (
            text[start + 1 : start + 2].isspace()
            and not text[start : start + 1].isspace()
        )
        for stop in range(end, limits[start] + 1) if is_word_end else [end]:
            substring = text[start:stop]
            yield _Part(xxhash.xxh3_64_intdigest(substring) >> 1, substring), start, 1


def _split_piece(piece: dict, splits: _Splits, min_repeat_bytes: int) -> list[dict]:
    """Split a piece into smaller pieces, each routed by the fingerprint of its windows.

    Periodic text produces the same parts every few bytes; these duplicates only extend ``reach``.
    """
    parts, last_seen = [], {}
    for split, start, occurrences in splits:
        origin = piece["origin"] + start
        part, prev_start = last_seen.get(split, (None, 0))
        if part is None or start - prev_start > min_repeat_bytes:
            part = piece | split._asdict() | {"origin": origin}
            parts.append(part)
        part["reach"] = piece["reach"] + origin - part["origin"]
        part["uses"] = 2 if part["reach"] else occurrences
        last_seen[split] = part, start
    return parts


def _resplit_pieces(
    window: int,
    choices: int,
    batches: Iterator[pa.RecordBatch],
    words: int | None = None,
) -> Iterator[ColumnBatch]:
    """Re-split every piece and yield the resulting parts in batches.

    Parts overlap, so they can total up to ``window`` times the size of their piece. Batches are
    therefore bounded by output size rather than input size.
    """
    window_anchors = Anchors(window, choices)
    prefix_anchors = PrefixAnchors(window, choices, words) if words else None

    def iter_parts(piece: dict) -> Iterator[dict]:
        if not words or piece["windows"]:
            yield from _split_piece(
                piece, _split_by_windows(window_anchors, piece["text"]), window
            )
        if words and piece["openings"]:
            splits = _split_by_prefixes(
                prefix_anchors, piece["text"], piece["openings"]
            )
            yield from _split_piece(piece, splits, prefix_anchors.shortest)

    buffer, buffer_bytes = defaultdict(list), 0
    batch_slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )
    for piece in chain.from_iterable(map(pa.RecordBatch.to_pylist, batch_slices)):
        for part in iter_parts(piece):
            for name, value in part.items():
                buffer[name].append(value)
            buffer_bytes += len(part["text"])
            if buffer_bytes >= SLICE_BYTES:
                yield buffer
                buffer, buffer_bytes = defaultdict(list), 0
    if buffer:
        yield buffer


def _route_pieces(
    pieces: DataFrame, repeats: RepeatConfig, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Re-split oversized routes until they fit in a merge group.

    Return the pieces from every split level, and the routes to merge with the ``size`` of their
    distinct text.
    """
    all_pieces, all_routes = [], []
    is_oversized = col("size") > 2 * repeats.merge_bytes
    for level, choices in enumerate([*repeats.anchor_choices(), None]):
        pieces = save(_named(pieces, level))
        routes = save(_route_sizes(pieces))
        oversized_routes = routes.filter(is_oversized).select("route")
        all_pieces.append(pieces)
        if choices is None or oversized_routes.isEmpty():
            all_routes.append(routes)
            break
        all_routes.append(routes.filter(~is_oversized))
        resplit_fn = partial(
            _resplit_pieces, repeats.window, choices, words=repeats.words
        )
        pieces = pieces.drop("uses", "piece", "size")
        pieces = join_lookup(pieces, oversized_routes, ["route"], "left_semi")
        pieces = map_batches(pieces, resplit_fn, _piece_schema(pieces))
    return reduce(DataFrame.union, all_pieces), reduce(DataFrame.union, all_routes)


def _named(pieces: DataFrame, level: int) -> DataFrame:
    """Salt routes by split level, and add ``size`` and a ``piece`` hash of route and contents."""
    header = concat_ws(":", "route", "windows", "openings", lit("")).cast("binary")
    return pieces.withColumn("route", xxhash64(lit(level), "route")).withColumns(
        {"piece": unhex(sha2(concat(header, "text"), 256)), "size": length("text")}
    )


def _route_sizes(pieces: DataFrame) -> DataFrame:
    distinct_pieces = pieces.groupBy("route", "piece", "size").agg(
        F.sum("uses").alias("uses")
    )
    totals = distinct_pieces.groupBy("route").agg(
        F.sum("size").alias("size"), F.sum("uses").alias("uses")
    )
    return totals.filter(col("uses") > 1).drop("uses")


def _bin_pack_routes(routes: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Assign each ``route`` to a ``merge`` group."""
    is_small = col("size") <= _PACKED_SHARE * repeats.merge_bytes
    small_route_bytes = routes.filter(is_small).select(F.sum("size")).first()[0] or 0
    bucket = pmod("route", small_route_bytes // repeats.merge_bytes + 1)
    return routes.select(
        "route", when(is_small, bucket).otherwise(col("route")).alias("merge")
    )


def _merge_shards(
    pieces: DataFrame, routes: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Return the repeated byte ranges ``start:stop`` of each distinct ``piece``.

    ``by_words`` flags the ranges found by word-based matching.
    """
    merge_groups = _bin_pack_routes(routes, repeats)
    content_cols = ["text", "windows", "openings"]
    candidates = join_lookup(
        pieces.select("route", "piece", "reach", *content_cols), merge_groups, ["route"]
    )
    # A row with nonzero reach represents at least two occurrences, which is enough for a repeat.
    copies = F.sum(when(col("reach") > 0, 2).otherwise(1))
    sharded_pieces = (
        candidates.groupBy("route", "merge", "piece")
        .agg(
            *[first(name).alias(name) for name in content_cols], copies.alias("copies")
        )
        .withColumn("shard", pmod(xxhash64("piece"), repeats.shards))
    )
    # Processing this data costs far more than shuffling it, so partitions must not be coalesced.
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    shards = map_groups(
        sharded_pieces.repartition(num_partitions, "merge", "shard"),
        ["merge", "shard"],
        _transform_shard,
        _SHARD,
    )
    merge_fn = partial(_merge_transforms, repeats)
    schema = "piece binary, start long, stop long, by_words boolean"
    return map_groups(
        shards.repartition(num_partitions, "merge"), ["merge"], merge_fn, schema
    )


def _transform_shard(shard: pa.Table) -> ColumnBatch:
    texts = shard["text"].to_pylist()
    counts = [shard[name].to_pylist() for name in ("windows", "openings", "copies")]
    pieces = zip(shard["piece"].to_pylist(), map(len, texts), *counts)
    return {
        "merge": shard["merge"][:1],
        "transform": [bwt.transform(texts).tobytes()],
        "pieces": [list(pieces)],
    }


def _merge_transforms(repeats: RepeatConfig, shards: pa.Table) -> ColumnBatch:
    transforms = [
        np.frombuffer(buffer, bwt.SYMBOL) for buffer in shards["transform"].to_pylist()
    ]
    pieces_by_shard = shards["pieces"].combine_chunks()
    piece_ids, sizes, *counts = pieces_by_shard.flatten().flatten()
    # Each piece is followed by a separator, and each shard by an end marker.
    offsets = (
        lengths_to_offsets(sizes.to_numpy() + 1)[:-1]
        + pc.list_parent_indices(pieces_by_shard).to_numpy()
    )
    copies = np.zeros(sum(map(len, transforms)))
    prefix_mask, duplicate_mask = np.zeros((2, len(copies)), bool)
    pieces = zip(offsets.tolist(), *[column.to_pylist() for column in (sizes, *counts)])
    for offset, size, n_windows, n_prefixes, n_copies in pieces:
        copies[offset : offset + n_windows] = n_copies
        prefix_mask[offset : offset + n_prefixes] = True
        duplicate_mask[offset : offset + size] = n_copies > 1

    merge = bwt.MergedSuffixes(transforms, repeats.window)
    starts, stops = find_true_runs(merge.repeated(copies))
    matches = [(starts, stops + repeats.window - 1)]
    n_byte_matches = len(starts)
    if repeats.words:
        matches.append(
            find_true_runs(duplicate_mask | _passage_mask(merge, prefix_mask, repeats))
        )
    starts, stops = np.hstack(matches)
    piece_indices = np.searchsorted(offsets, starts, side="right") - 1
    return {
        "piece": piece_ids.take(piece_indices),
        "start": starts - offsets[piece_indices],
        "stop": stops - offsets[piece_indices],
        "by_words": np.arange(len(starts)) >= n_byte_matches,
    }


def _passage_mask(
    merge: bwt.MergedSuffixes, prefix_mask: np.ndarray, repeats: RepeatConfig
) -> np.ndarray:
    """Return a mask of the merge positions covered by a match that includes a full prefix."""
    positions = np.arange(len(prefix_mask))
    ends = positions + merge.longest_matches(prefix_mask)
    is_long = ends >= WordBounds(merge.text()).ends(repeats.window, repeats.words)
    return np.maximum.accumulate(ends * is_long) > positions

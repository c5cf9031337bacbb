"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (windows) are broadcast as a hash set. Every document window is looked
up in the set, and each hit is verified word by word. Documents are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from paytally.llm.support.spans import (
    SPANS_SCHEMA,
    merged,
    split_around_spans,
    find_true_runs,
)
from paytally.llm.support.tables import temp_column_name
from paytally.llm.support.tasks import lengths_to_offsets, text_udf, utf8_bytes
from paytally.llm.support.words import WordRule, Words, window_coverage_mask
from paytally.storage.shared import checkpoint_reliably

# Words are runs of digits, letters and non-ASCII characters, so matching ignores ASCII punctuation.
_WORDS = WordRule(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)

_HITS = (
    f"struct<n_words: long, n_hit: long, spans: {SPANS_SCHEMA}, items: array<string>>"
)


@dataclass(frozen=True)
class Benchmark:
    """Evaluation items that must not appear in training text.

    Attributes:
        items: DataFrame of ``item_id`` and ``text``. Items without words match nothing. Items with
            a null id are matched but not reported, and duplicate ids are reported once.
        window_words: number of consecutive words required for a match. A shorter item is treated
            as a single window.
        broadcast_bytes: approximate limit on item text per broadcast; its hash set is about ten
            times larger. Larger benchmarks are split into parts, with one document scan per part.
    """

    items: DataFrame
    window_words: int = 10
    broadcast_bytes: int = 16 << 20


def find_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items`` for each row.

    A word is a hit if it lies in any occurrence of a benchmark window. ``spans`` holds the UTF-8
    byte ranges of maximal runs of hits, and ``items`` the ids of all matched items as sorted
    strings. Null or empty text has no words. Each row is scanned independently and in full, so ids
    may be null or duplicated. Either table may be empty, and other columns are ignored.
    """
    return _with_hits(documents.select("doc_id", "text"), benchmark, "hits").select(
        "doc_id", "hits.*"
    )


def drop_contaminated(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows with any benchmark match, preserving all columns."""
    hits_col = temp_column_name()
    return (
        _with_hits(documents, benchmark, hits_col)
        .where(col(hits_col)["n_hit"] == 0)
        .drop(hits_col)
    )


def cut_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Remove matched spans from ``text``, preserving all rows and columns. Null text stays null."""
    hits_col = temp_column_name()
    cleaned_bytes = text_udf(documents.sparkSession, _remove_spans, "binary")(
        utf8_bytes(), col(hits_col)["spans"]
    )
    cleaned_text = when(col("text").isNotNull(), cleaned_bytes.cast("string"))
    return (
        _with_hits(documents, benchmark, hits_col)
        .withColumn("text", cleaned_text)
        .drop(hits_col)
    )


def _remove_spans(texts: Sequence[bytes], spans: Sequence) -> Iterator[bytes]:
    return (
        b"".join(split_around_spans(text, merged(doc_spans)))
        for text, doc_spans in zip(texts, spans)
    )


def _with_hits(
    documents: DataFrame, benchmark: Benchmark, output_col: str
) -> DataFrame:
    spark = documents.sparkSession
    items = benchmark.items.select(
        col("item_id").cast("string"), utf8_bytes().alias("text")
    ).distinct()
    item_bytes = length("text") + zeroifnull(octet_length("item_id"))
    num_parts = (
        items.select(F.sum(item_bytes)).first()[0] or 0
    ) // benchmark.broadcast_bytes + 1

    df = documents.withColumn(output_col, lit(None).cast(_HITS))
    for part in range(num_parts):
        ids, texts = items.where(
            pmod(xxhash64(*items.columns), num_parts) == part
        ).toArrow()
        index = _BenchmarkIndex(
            ids.to_pylist(), texts.to_pylist(), benchmark.window_words
        )
        scan_udf = text_udf(
            spark, partial(_scan, spark.sparkContext.broadcast(index)), _HITS
        )
        # Checkpoint between scans so executors hold only one benchmark part in memory at a time.
        df = (checkpoint_reliably(df) if part else df).withColumn(
            output_col, scan_udf(utf8_bytes(), output_col)
        )
    return df


def _window_hashes(codes: np.ndarray, width: int, seed: int) -> np.ndarray:
    multiplier = np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
    hashes = symbols = codes.astype(np.uint64)
    for shift in range(1, width):
        hashes = hashes[:-1] * multiplier + symbols[shift:]
    return hashes


class _WindowSet:
    """Hash index from distinct benchmark windows of one width to the items containing them."""

    def __init__(self, words: Words, starts: np.ndarray, width: int):
        self.width, self._codes = width, words.codes
        # Retry with a new seed on a hash collision.
        for seed in count():
            hashes = _window_hashes(words.codes, width, seed)[starts]
            distinct = np.unique(hashes, return_index=True, return_inverse=True)
            self._hashes, first_indices, windows = distinct
            self._seed = seed
            self._starts = starts[first_indices]
            if self._verified(words.codes, starts, windows).all():
                break
        self._items = words.texts[starts[np.argsort(windows, kind="stable")]]
        self._item_bounds = lengths_to_offsets(np.bincount(windows))

    @cached_property
    def _table(self) -> pd.Index:
        return pd.Index(self._hashes)

    def _verified(
        self, codes: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        benchmark_starts = self._starts[windows]
        word_matches = [
            codes[starts + i] == self._codes[benchmark_starts + i]
            for i in range(self.width)
        ]
        return np.all(word_matches, axis=0)

    def find(self, codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Return the index of the benchmark window starting at each word, or -1 if none matches."""
        matches = np.full(len(codes), -1)
        windows = self._table.get_indexer(_window_hashes(codes, self.width, self._seed))
        starts = np.flatnonzero(windows >= 0)
        in_same_text = texts[starts] == texts[starts + self.width - 1]
        starts = starts[in_same_text & self._verified(codes, starts, windows[starts])]
        matches[starts] = windows[starts]
        return matches

    def items_of(self, window: int) -> list[int]:
        """Return the indices of the items that contain a window."""
        return self._items[
            self._item_bounds[window] : self._item_bounds[window + 1]
        ].tolist()


class _BenchmarkIndex:
    """Index over a subset of benchmark items, with one window set per width."""

    def __init__(self, ids: Sequence[str | None], texts: Sequence[bytes], width: int):
        words = _WORDS.split(texts)
        self.ids, self.vocabulary = ids, words.vocabulary
        widths = np.minimum(words.counts, width)[words.texts]
        in_bounds = np.arange(len(widths)) + widths <= words.bounds[1:][words.texts]
        self.sets = [
            _WindowSet(
                words,
                np.flatnonzero(in_bounds & (widths == window_width)),
                window_width,
            )
            for window_width in np.unique(widths).tolist()
        ]


def _scan(
    shared: Broadcast[_BenchmarkIndex],
    texts: Sequence[bytes],
    earlier: Sequence[dict | None],
) -> Iterator[tuple]:
    """Yield the hits for each text, merged with its hits from earlier benchmark parts."""
    index, words = shared.value, _WORDS.split(texts)
    vocab_mapping = pc.index_in(words.vocabulary, value_set=index.vocabulary).fill_null(
        -1
    )
    codes = vocab_mapping.to_numpy()[words.codes]

    hit_mask = np.zeros(len(codes), bool)
    matched_ids = [set() for _ in texts]
    for window_set in index.sets:
        matches = window_set.find(codes, words.texts)
        start_mask = matches >= 0
        hit_mask |= window_coverage_mask(start_mask, window_set.width)
        for text_index, window in set(
            zip(words.texts[start_mask].tolist(), matches[start_mask].tolist())
        ):
            matched_ids[text_index].update(
                index.ids[item] for item in window_set.items_of(window)
            )

    per_text_arrays = map(words.by_text, (hit_mask, words.starts, words.stops))
    for prev_hits, ids, is_hit, starts, stops in zip(
        earlier, matched_ids, *per_text_arrays
    ):
        if prev_hits:
            ids.update(prev_hits["items"])
            for span in merged(prev_hits["spans"]):
                is_hit[slice(*starts.searchsorted(span))] = True
        spans = []
        if n_hit := np.count_nonzero(is_hit):
            run_starts, run_stops = find_true_runs(is_hit)
            spans = list(
                zip(starts[run_starts].tolist(), stops[run_stops - 1].tolist())
            )
        yield len(is_hit), n_hit, spans, sorted(ids - {None})

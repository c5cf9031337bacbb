"""Sliding-window text fingerprinting using the winnowing algorithm.

A window's anchor is its fixed-length substring with the minimum hash (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). The anchor depends only on the window's bytes, so identical windows have
the same fingerprint at any offset, and adjacent windows usually share a fingerprint.
"""

from collections.abc import Sequence

import numpy as np

# Runs never cross a chunk boundary, which limits the size of segments extracted from long texts.
CHUNK_BYTES = 16_384

_HASH_BASE = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))
_EMPTY_RUNS = np.empty((5, 0), np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _range_minimum(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return ``min(values[i:stops[i]])`` for each index ``i``. Requires ``stops[i] > i``."""
    if not len(stops):
        return values[:0]
    widths = stops - np.arange(len(stops))
    span = int(widths.min())
    max_width = int(widths.max())
    values = _sliding_minimum(values, span)
    minima = np.minimum(values[: len(stops)], values[stops - span])
    while 2 * span < max_width:
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
        indices = np.flatnonzero(widths > span)
        minima[indices] = np.minimum(values[indices], values[stops[indices] - span])
    return minima


class WordBounds:
    """Word boundaries in a byte array, with words delimited by ASCII whitespace."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        in_word = np.frombuffer(
            (b" %b " % data.tobytes()).translate(_IS_WORD_BYTE), bool
        )
        (boundaries,) = (in_word[1:] != in_word[:-1]).nonzero()
        stops = np.concatenate([[0], boundaries[1::2], [len(data)]])
        self._starts = boundaries[::2]
        self._strides = stops[1:] - stops[:-1]

    def ends(self, n_bytes: int, words: int) -> np.ndarray:
        """For each offset, return where a span first reaches ``n_bytes`` bytes or ``words`` words.

        A partial word counts as one word. If too little input remains, the returned end offset
        exceeds the input length.
        """
        last_word_starts = np.concatenate(
            [self._starts[words - 1 :], np.full(words, self._size)]
        )
        ends_by_words = (last_word_starts[: len(self._strides)] + 1).repeat(
            self._strides
        )
        return np.minimum(ends_by_words, np.arange(n_bytes, n_bytes + self._size))


class Anchors:
    """Fingerprints windows of ``window`` bytes, each with ``choices`` candidate anchors.

    Fewer candidates give longer anchors, which distinguish more windows but produce shorter runs.
    """

    def __init__(self, window: int, choices: int):
        self.window = window
        self.choices = choices
        self.shortest = window
        self._length = window - choices + 1
        self._powers = _powers(_HASH_BASE, CHUNK_BYTES + window)
        self._inverses = _powers(
            pow(_HASH_BASE, -1, 1 << 64), CHUNK_BYTES + window
        ) * np.uint64(_HASH_BASE)

    def runs(self, texts: Sequence[bytes]) -> dict[str, np.ndarray]:
        """Find runs of consecutive windows that share a fingerprint.

        Returns each run's ``text`` index, its ``fingerprint``, the ``start:stop`` range of its
        window offsets, and ``uses``: 2 if a window may repeat within the run, otherwise 1.
        """
        chunk_runs = [_EMPTY_RUNS]
        for text_index, text in enumerate(texts):
            for start in range(0, len(text) - self.shortest + 1, CHUNK_BYTES):
                chunk = text[start : start + CHUNK_BYTES + self.window - 1]
                chunk_runs.append(self._runs_of_chunk(chunk, text_index, start))
        return dict(
            zip(("text", "fingerprint", "start", "stop", "uses"), np.hstack(chunk_runs))
        )

    def _hashes(
        self, data: np.ndarray, prefix_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash of each candidate anchor and the minimum hash in each window."""
        k = self._length
        hashes = (prefix_sums[k:] - prefix_sums[:-k]) * self._inverses[
            : len(prefix_sums) - k
        ]
        return hashes, _sliding_minimum(hashes, self.choices)

    def _runs_of_chunk(self, chunk: bytes, text_index: int, offset: int) -> np.ndarray:
        data = np.frombuffer(chunk, np.uint8)
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(chunk)], out=prefix_sums[1:])
        hashes, minima = self._hashes(data, prefix_sums)
        if not len(minima):
            return _EMPTY_RUNS

        same_as_next = np.append(minima[1:] == minima[:-1], False)
        stops = np.flatnonzero(~same_as_next) + 1
        starts = np.append(0, stops[:-1])
        # Detect periodic text, where the anchor leaves the window and an identical one replaces it.
        repeats = np.logical_or.reduceat(
            same_as_next & (hashes[: len(minima)] == minima), starts
        )
        text_indices = np.full(len(starts), text_index)
        fingerprints = minima[starts].view(np.int64)
        return np.array(
            [text_indices, fingerprints, offset + starts, offset + stops, 1 + repeats]
        )


class PrefixAnchors(Anchors):
    """Fingerprints prefixes: windows truncated at the first byte of word number ``words``.

    Anchors are truncated proportionally, so a prefix of short words still has many candidates.
    """

    def __init__(self, window: int, choices: int, words: int):
        super().__init__(window, choices)
        self.words = words
        self.shortest = min(window, 2 * words - 1)
        self._anchor_words = max(2, words * self._length // window)

    def _hashes(
        self, data: np.ndarray, prefix_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = WordBounds(data)
        anchor_ends = bounds.ends(self._length, self._anchor_words)
        window_ends = bounds.ends(self.window, self.words)[:CHUNK_BYTES]
        anchor_ends, window_ends = (
            ends[: ends.searchsorted(len(prefix_sums))]
            for ends in (anchor_ends, window_ends)
        )
        hashes = (
            prefix_sums[anchor_ends] - prefix_sums[: len(anchor_ends)]
        ) * self._inverses[: len(anchor_ends)]
        cumulative_anchor_counts = np.bincount(
            anchor_ends, minlength=len(prefix_sums)
        ).cumsum()
        return hashes, _range_minimum(hashes, cumulative_anchor_counts[window_ends])

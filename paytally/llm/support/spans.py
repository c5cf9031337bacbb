"""Utilities for spans: half-open byte ranges within a text."""

from collections.abc import Iterable, Mapping

import numpy as np

SPANS_SCHEMA = "array<struct<start: long, stop: long>>"

Span = tuple[int, int]


def merged(spans: Iterable[Mapping[str, int]] | None) -> list[Span]:
    """Sort the spans of a ``SPANS_SCHEMA`` value and merge those that overlap or are adjacent."""
    merged_spans: list[Span] = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans or ()):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(merged_spans[-1][1], stop)
        else:
            merged_spans.append((start, stop))
    return merged_spans


def split_around_spans(text: bytes, spans: Iterable[Span]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after the given spans."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of consecutive true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]

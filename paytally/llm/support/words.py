"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from paytally.llm.support.tasks import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"

# UTF-8 suffix of each Unicode whitespace character: its single byte, or its last two bytes.
_SPACE_ENDINGS = [
    int.from_bytes(space.encode()[-2:])
    for space in filter(str.isspace, map(chr, range(0x3001)))
]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        vocabulary: the distinct words.
        codes: the vocabulary index of each word.
        bounds: word offsets per text; text ``i`` contains the words ``bounds[i]:bounds[i + 1]``.
        edges: interleaved start and stop byte offsets of each word in the concatenated texts.
        origins: the start byte offset of each text in the concatenated texts.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    origins: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start byte offset of each word within its text."""
        return self.edges[::2] - self.origins[self.texts]

    @property
    def stops(self) -> np.ndarray:
        """The exclusive end byte offset of each word within its text."""
        return self.edges[1::2] - self.origins[self.texts]

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Split per-word values into one array per text."""
        return (values[start:stop] for start, stop in pairwise(self.bounds.tolist()))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def window_ids(self, width: int, per_text: bool = False) -> np.ndarray:
        """Return an id for the n-gram starting at each word; ids match exactly when n-grams do.

        The id is -1 where fewer than ``width`` words remain in the text. With ``per_text``, n-grams
        from different texts always get different ids.
        """
        n_windows = max(len(self.codes) - width + 1, 0)
        ids = self.texts[:n_windows] if per_text else np.zeros(n_windows, np.int64)
        for shift in range(width):
            ids, _ = pd.factorize(
                ids * len(self.vocabulary) + self.codes[shift : shift + n_windows]
            )
        ids[self.texts[:n_windows] != self.texts[width - 1 :]] = -1
        return np.pad(ids, (0, len(self.codes) - n_windows), constant_values=-1)


Splitter = Callable[[Sequence[bytes]], Words]


def _build_words(
    word_bytes: bytes, word_offsets: np.ndarray, text_offsets: np.ndarray
) -> Words:
    """Build ``Words`` from the concatenated word bytes and the word and text byte offsets."""
    starts = word_offsets[::2]
    stops = word_offsets[1::2]
    buffers = map(pa.py_buffer, (lengths_to_offsets(stops - starts), word_bytes))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        word_offsets,
        text_offsets,
    )


class WordRule:
    """Tokenizer that splits on ASCII whitespace and any additional ``separators``.

    If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(self, separators: bytes = b"", lower: bool = False):
        from_bytes = WHITE_SPACE + separators
        to_bytes = b" " * len(from_bytes)
        if lower:
            from_bytes += string.ascii_uppercase.encode()
            to_bytes += string.ascii_lowercase.encode()
        self._table = bytes.maketrans(from_bytes, to_bytes)

    def split(self, texts: Sequence[bytes]) -> Words:
        """Split a batch of texts into words."""
        joined = b" ".join([b"", *texts, b""]).translate(self._table)
        in_word = np.frombuffer(joined, np.uint8) != ord(" ")
        word_offsets = np.flatnonzero(in_word[1:] != in_word[:-1])
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        return _build_words(joined.translate(None, b" "), word_offsets, text_offsets)


def split_before_spaces(texts: Sequence[bytes]) -> Words:
    """Split texts losslessly, starting a new word at each space not preceded by whitespace."""
    joined = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    padded_bytes = np.frombuffer(b"\0\0" + joined, np.uint8)
    space_offsets = np.flatnonzero(padded_bytes[2:] == ord(" "))
    second_last = padded_bytes[space_offsets].astype(np.int32)
    last = padded_bytes[space_offsets + 1]
    suffixes = np.where(last < 0x80, last, second_last << 8 | last)
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        space_offsets[~np.isin(suffixes, _SPACE_ENDINGS)]
    ] = True
    return _build_words(
        joined, np.repeat(np.flatnonzero(is_boundary), 2)[1:-1], text_offsets
    )


def window_coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words covered by windows of ``width`` words, given a mask of their starts."""
    covered = start_mask.copy()
    for shift in range(1, width):
        covered[shift:] |= start_mask[:-shift]
    return covered
